-- Fair odds and probability of every first prop quote under its book's margin curve.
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
), pq AS (
  SELECT snapshot_ts, event_id, market_key, name, point, seq, CAST(trunc(price) AS INTEGER) AS price,
         coalesce(nullif(description, ''), nullif(name, ''), 'Unknown') AS player,
         replace(coalesce(nullif(book_title, ''), nullif(book_key, ''), 'Book'), ' ', '') AS book
  FROM flat WHERE starts_with(market_key, 'player_') AND price <> 0
), firsts AS (
  SELECT snapshot_ts, event_id, market_key, player, name, point, book, price, seq,
         CASE WHEN price > 0 THEN 1 + price / 100.0 ELSE 1 + 100.0 / abs(price) END AS dec
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_ts, event_id, market_key, player, name, point, book
                                     ORDER BY seq) AS rn FROM pq)
  WHERE rn = 1
), doc AS (
  SELECT body FROM curve_docs ORDER BY published_at DESC, doc_id DESC LIMIT 1
), curves AS (
  SELECT k AS curve_book,
         CAST(json_extract(body, '$."' || k || '".a') AS DOUBLE) AS a,
         CAST(json_extract(body, '$."' || k || '".b') AS DOUBLE) AS b,
         CAST(json_extract(body, '$."' || k || '".c') AS DOUBLE) AS c
  FROM (SELECT body, unnest(json_keys(body)) AS k FROM (SELECT * FROM doc WHERE json_valid(body)))
), coef AS (
  SELECT f.*, CASE WHEN cv.curve_book IS NOT NULL THEN 'book' WHEN pl.curve_book IS NOT NULL THEN 'pooled' ELSE 'builtin' END AS curve_source,
         coalesce(cv.a, pl.a, 0.0) AS a, coalesce(cv.b, pl.b, 0.13) AS b, coalesce(cv.c, pl.c, 0.00033) AS c
  FROM firsts f
  LEFT JOIN (SELECT * FROM curves WHERE curve_book = '_pooled') pl ON true
  LEFT JOIN curves cv ON cv.curve_book = f.book
), fair AS (
  SELECT *, CASE WHEN fair_odds > 0 THEN 100.0 / (fair_odds + 100.0) WHEN fair_odds < 0 THEN abs(fair_odds) / (abs(fair_odds) + 100.0)
                 ELSE 0.0 END AS fair_prob
  FROM (SELECT *, greatest(a + b * abs(price) + c * abs(price) * abs(price), 0.1 * abs(price)) AS vig,
               CASE WHEN price >= 0 THEN abs(price) + greatest(a + b * abs(price) + c * abs(price) * abs(price), 0.1 * abs(price))
                    ELSE -(abs(price) - greatest(a + b * abs(price) + c * abs(price) * abs(price), 0.1 * abs(price))) END AS fair_odds
        FROM coef)
)
SELECT snapshot_ts, event_id, market_key, player, name, point, book, price, fair_odds, fair_prob, curve_source, price < 0 AND abs(price) - vig < 100 AS curve_out_of_range FROM fair
