-- One row per outcome of every status-200 payload with a price, numbered in payload order.
WITH b AS (
  SELECT payload_id, event_id, bi AS book_pos, bookmakers[bi + 1] AS bk
  FROM (SELECT *, unnest(range(len(bookmakers))) AS bi FROM odds_payloads
        WHERE http_status = 200 AND bookmakers IS NOT NULL)
), m AS (
  SELECT payload_id, event_id, book_pos, bk.key AS book_key, bk.title AS book_title, mi AS market_pos, bk.markets[mi + 1] AS mk
  FROM (SELECT *, unnest(range(len(bk.markets))) AS mi FROM b WHERE bk.markets IS NOT NULL)
), o AS (
  SELECT payload_id, event_id, book_pos, market_pos, oi AS outcome_pos, book_key, book_title,
         mk.key AS market_key, mk.outcomes[oi + 1] AS oc
  FROM (SELECT *, unnest(range(len(mk.outcomes))) AS oi FROM m WHERE mk.outcomes IS NOT NULL)
)
SELECT payload_id, event_id, CAST(book_pos AS INTEGER) AS book_pos, CAST(market_pos AS INTEGER) AS market_pos,
       CAST(outcome_pos AS INTEGER) AS outcome_pos, book_key, book_title, market_key,
       oc.name AS name, oc.description AS description, oc.price AS price, oc.point AS point,
       row_number() OVER (ORDER BY payload_id, book_pos, market_pos, outcome_pos) AS seq
FROM o WHERE oc.price IS NOT NULL
