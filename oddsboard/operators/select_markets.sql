-- Each sport's outcomes of its profile's markets, labelled with their stat group or bet type.
WITH b AS (
  SELECT payload_id, event_id, sport_key, snapshot_ts, received_at, bi AS book_pos, bookmakers[bi + 1] AS bk
  FROM (SELECT *, unnest(range(len(bookmakers))) AS bi FROM odds_payloads
        WHERE http_status = 200 AND bookmakers IS NOT NULL)
), m AS (
  SELECT *, bk.key AS book_key, bk.title AS book_title, mi AS market_pos, bk.markets[mi + 1] AS mk
  FROM (SELECT *, unnest(range(len(bk.markets))) AS mi FROM b WHERE bk.markets IS NOT NULL)
), o AS (
  SELECT *, oi AS outcome_pos, mk.key AS market_key, mk.outcomes[oi + 1] AS oc
  FROM (SELECT *, unnest(range(len(mk.outcomes))) AS oi FROM m WHERE mk.outcomes IS NOT NULL)
), flat AS (
  SELECT payload_id, event_id, sport_key, snapshot_ts, received_at, CAST(book_pos AS INTEGER) AS book_pos,
         CAST(market_pos AS INTEGER) AS market_pos, CAST(outcome_pos AS INTEGER) AS outcome_pos, book_key, book_title,
         market_key, oc.name AS name, oc.description AS description, oc.price AS price, oc.point AS point,
         row_number() OVER (ORDER BY payload_id, book_pos, market_pos, outcome_pos) AS seq
  FROM o WHERE oc.price IS NOT NULL
)
SELECT payload_id, book_pos, market_pos, outcome_pos, f.market_key, l.stat_group AS "group"
FROM flat f JOIN threshold_ladders l ON l.market_key = f.market_key AND l.sport_key = f.sport_key
WHERE f.sport_key IN ('americanfootball_nfl', 'basketball_nba')
UNION ALL
SELECT payload_id, book_pos, market_pos, outcome_pos, market_key, CASE market_key WHEN 'spreads' THEN 'Spread' WHEN 'totals' THEN 'Total' ELSE 'Moneyline' END
FROM flat WHERE sport_key = 'americanfootball_ncaaf' AND market_key IN ('spreads', 'totals', 'h2h')
UNION ALL
SELECT payload_id, book_pos, market_pos, outcome_pos, market_key, 'To Hit 1+ HR'
FROM flat WHERE sport_key = 'baseball_mlb' AND market_key IN ('batter_home_runs', 'batter_home_runs_alternate')
