-- Per game and snapshot: median spread and total and mean home win probability of all books, and their moves since opening.
WITH teams AS (
  SELECT event_id, home_team, away_team FROM (
    SELECT *, CASE WHEN regexp_matches(commence_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
                   THEN TRY_CAST(commence_time AS TIMESTAMPTZ) END AS commence FROM sport_events)
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), chosen AS (
  SELECT p.* FROM odds_payloads p WHERE p.http_status = 200
  QUALIFY row_number() OVER (PARTITION BY p.event_id, p.snapshot_ts ORDER BY p.payload_id DESC) = 1
), b AS (
  SELECT event_id, sport_key, snapshot_ts, unnest(bookmakers) AS bk FROM chosen
), m AS (
  SELECT event_id, sport_key, snapshot_ts, coalesce(nullif(bk.title, ''), nullif(bk.key, '')) AS book, unnest(bk.markets) AS mk FROM b
), o AS (
  SELECT event_id, sport_key, snapshot_ts, book, mk.key AS market_key, unnest(mk.outcomes) AS oc FROM m
), d AS (
  SELECT event_id, sport_key, snapshot_ts, book, market_key, oc.name AS name, oc.description AS description, oc.point AS point,
         CAST(trunc(oc.price) AS INTEGER) AS price,
         CASE WHEN trunc(oc.price) > 0 THEN 1 + trunc(oc.price) / 100.0 ELSE 1 + 100.0 / abs(trunc(oc.price)) END AS dec
  FROM o WHERE trunc(oc.price) <> 0
), q AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY snapshot_ts, event_id, market_key, name, description, point, book ORDER BY dec DESC, price DESC) = 1
), n AS (
  SELECT q.*, lower(trim(q.name)) AS side, lower(trim(t.home_team)) AS home, lower(trim(t.away_team)) AS away
  FROM q LEFT JOIN teams t USING (event_id)
  WHERE q.description IS NOT NULL OR NOT (starts_with(market_key, 'player_') OR starts_with(market_key, 'batter_'))
), s AS (
  SELECT *, 'Over' AS side_a, side = 'over' AS first, point AS line FROM n WHERE side IN ('over', 'under') AND point IS NOT NULL
  UNION ALL SELECT *, 'Yes', side = 'yes', NULL FROM n WHERE side IN ('yes', 'no')
  UNION ALL SELECT *, 'Home', side IN ('home', home), CASE WHEN side IN ('home', home) THEN point ELSE 0 - point END
  FROM n WHERE home IS NOT NULL AND side IN ('home', 'away', home, away) AND (market_key = 'h2h') = (point IS NULL)
), pairs AS (
  SELECT snapshot_ts, event_id, market_key, description, side_a, line, book, max(dec) FILTER (first) AS a, max(dec) FILTER (NOT first) AS b
  FROM s WHERE (market_key IN ('spreads', 'h2h') AND side_a = 'Home') OR (market_key = 'totals' AND side_a = 'Over') GROUP BY ALL
), one AS (
  SELECT *, (1 / a) / (1 / a + 1 / b) AS share FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_ts, event_id, market_key, book
                             ORDER BY round(abs((1 / a) / (1 / a + 1 / b) - 0.5), 9), abs(line), line) = 1
), v AS (
  SELECT snapshot_ts, event_id, median(line) FILTER (market_key = 'spreads') AS spread, median(line) FILTER (market_key = 'totals') AS total,
         avg(share) FILTER (market_key = 'h2h') AS home_prob, CAST(count_if(market_key = 'spreads') AS INTEGER) AS n_spread,
         CAST(count_if(market_key = 'totals') AS INTEGER) AS n_total, CAST(count_if(market_key = 'h2h') AS INTEGER) AS n_h2h
  FROM one GROUP BY ALL
)
SELECT *, spread - arg_min(spread, snapshot_ts) FILTER (spread IS NOT NULL) OVER e AS spread_move,
       total - arg_min(total, snapshot_ts) FILTER (total IS NOT NULL) OVER e AS total_move,
       home_prob - arg_min(home_prob, snapshot_ts) FILTER (home_prob IS NOT NULL) OVER e AS home_prob_move
FROM v WINDOW e AS (PARTITION BY event_id)
