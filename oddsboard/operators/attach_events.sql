-- Outcomes of listed events with teams, the game label and the Eastern kickoff label.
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
), lst AS (
  SELECT *, CASE WHEN regexp_full_match(commence_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})')
                 THEN CAST(commence_time AS TIMESTAMPTZ) END AS commence
  FROM sport_events
), ev AS (
  SELECT event_id, sport_key AS ev_sport, commence, home_team, away_team, away_team || ' @ ' || home_team AS game,
         strftime(timezone('America/New_York', commence), '%Y-%m-%d %H:%M') || ' ET' AS kickoff_et
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) AS rn FROM lst)
  WHERE rn = 1
)
SELECT payload_id, book_pos, market_pos, outcome_pos, f.event_id, home_team, away_team, game, kickoff_et FROM flat f JOIN ev USING (event_id)
