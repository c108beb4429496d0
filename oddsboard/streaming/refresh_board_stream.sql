-- Each sport's board for its newest manifest snapshot: best price per bet over that snapshot's payloads.
WITH newest AS (SELECT sport_key, max(snapshot_ts) AS snapshot_ts FROM snapshot_manifest GROUP BY 1),
chosen AS (
  SELECT p.* FROM odds_payloads p JOIN newest n USING (sport_key, snapshot_ts)
  WHERE p.http_status = 200
  QUALIFY row_number() OVER (PARTITION BY p.event_id, p.sport_key ORDER BY p.payload_id DESC) = 1
), b AS (
  SELECT payload_id, event_id, sport_key, snapshot_ts, bi AS book_pos, bookmakers[bi + 1] AS bk
  FROM (SELECT *, unnest(range(len(bookmakers))) AS bi FROM chosen WHERE bookmakers IS NOT NULL)
), m AS (
  SELECT *, bk.key AS book_key, bk.title AS book_title, mk
  FROM (SELECT *, unnest(bk.markets) AS mk FROM b WHERE bk.markets IS NOT NULL)
), o AS (
  SELECT sport_key, snapshot_ts, event_id, mk.key AS market_key, oc.name AS name, oc.description AS description,
         oc.point AS point, CAST(trunc(oc.price) AS INTEGER) AS price,
         coalesce(nullif(book_title, ''), nullif(book_key, '')) AS book
  FROM (SELECT *, unnest(mk.outcomes) AS oc FROM m WHERE mk.outcomes IS NOT NULL)
  WHERE oc.price IS NOT NULL AND oc.price <> 0
), d AS (
  SELECT *, CASE WHEN price > 0 THEN 1 + price / 100.0 ELSE 1 + 100.0 / abs(price) END AS dec FROM o WHERE price <> 0
), per_book AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY sport_key, event_id, market_key, name, description, point, book
                                             ORDER BY dec DESC) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sport_key, event_id, market_key, name, description, point ORDER BY dec DESC, book) AS br
  FROM per_book
)
SELECT sport_key, snapshot_ts, event_id, market_key, name, description, point, CAST(count(*) AS INTEGER) AS n_books,
       max(CASE WHEN br = 1 THEN book END) AS best_book, max(CASE WHEN br = 1 THEN price END) AS best_odds
FROM ranked GROUP BY sport_key, snapshot_ts, event_id, market_key, name, description, point
