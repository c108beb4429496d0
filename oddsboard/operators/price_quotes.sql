-- Decimal odds and implied probability of every outcome with a non-zero price.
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
)
SELECT payload_id, book_pos, market_pos, outcome_pos, price,
       CASE WHEN price > 0 THEN 1 + price / 100 ELSE 1 + 100 / abs(price) END AS decimal_odds,
       CASE WHEN price > 0 THEN 100 / (price + 100) ELSE abs(price) / (abs(price) + 100) END AS implied_prob
FROM flat WHERE price IS NOT NULL AND price <> 0
