-- Usable outcomes of status-200 payloads with the start of the event's newest parseable listing.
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
         market_key, oc.name AS name, oc.description AS description, oc.price AS price, oc.point AS point
  FROM o
), starts AS (
  SELECT event_id, arg_max(commence, (listed_at, commence)) AS commence
  FROM (SELECT event_id, listed_at,
               CASE WHEN regexp_full_match(commence_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})')
                    THEN CAST(commence_time AS TIMESTAMPTZ) END AS commence
        FROM sport_events)
  WHERE commence IS NOT NULL GROUP BY event_id
)
SELECT payload_id, f.event_id, sport_key, snapshot_ts, received_at, s.commence, book_pos, market_pos, outcome_pos,
       book_key, book_title, market_key, name, description, price, point
FROM flat f LEFT JOIN starts s USING (event_id)
WHERE price IS NOT NULL AND (price <= -100 OR price >= 100)
