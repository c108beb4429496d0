-- Basketball ladder targets from 'N+' labels or the rounded-up line, kept only on the ladder.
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
), t AS (
  SELECT f.*, l.stat_group, l.rungs,
         coalesce(TRY_CAST(nullif(regexp_extract(name, '(\d+)\+', 1), '') AS BIGINT),
                  TRY_CAST(nullif(regexp_extract(description, '(\d+)\+', 1), '') AS BIGINT),
                  CAST(ceil(point - 1e-9) AS BIGINT)) AS target
  FROM flat f JOIN threshold_ladders l ON l.market_key = f.market_key AND l.sport_key = 'basketball_nba'
  WHERE f.sport_key = 'basketball_nba'
)
SELECT payload_id, book_pos, market_pos, outcome_pos, stat_group, CASE WHEN market_key = 'player_double_double' THEN 'Yes' ELSE CAST(target AS VARCHAR) END AS threshold
FROM t WHERE market_key = 'player_double_double' OR (rungs IS NOT NULL AND list_contains(rungs, target))
