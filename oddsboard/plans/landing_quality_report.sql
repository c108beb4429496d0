-- Daily per-sport validation counts of landed payloads and their outcomes.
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
), per_payload AS (
  SELECT p.payload_id, p.sport_key, CAST(p.snapshot_ts AS DATE) AS day,
         p.http_status <> 200 AS failed,
         p.http_status = 200 AND coalesce(len(p.bookmakers), 0) = 0 AS empty,
         p.received_at > p.snapshot_ts + INTERVAL 1 HOUR AS late,
         p.event_id NOT IN (SELECT event_id FROM sport_events) AS unlisted
  FROM odds_payloads p
), per_outcome AS (
  SELECT sport_key, CAST(snapshot_ts AS DATE) AS day, count(*) AS n_outcomes,
         count(*) FILTER (WHERE price IS NULL) AS n_null_price, count(*) FILTER (WHERE price = 0) AS n_zero_price
  FROM flat GROUP BY 1, 2
)
SELECT sport_key, day, count(*) AS n_payloads, count(*) FILTER (WHERE failed) AS n_failed,
       count(*) FILTER (WHERE empty) AS n_empty, coalesce(max(o.n_outcomes), 0) AS n_outcomes,
       coalesce(max(o.n_null_price), 0) AS n_null_price, coalesce(max(o.n_zero_price), 0) AS n_zero_price,
       count(*) FILTER (WHERE unlisted) AS n_unlisted, count(*) FILTER (WHERE late) AS n_late
FROM per_payload p LEFT JOIN per_outcome o USING (sport_key, day)
GROUP BY sport_key, day
