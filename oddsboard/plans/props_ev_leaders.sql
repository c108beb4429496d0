-- Props ranked by curve-based expected return (at least four books per bet and snapshot).
WITH b AS (
  SELECT payload_id, event_id, snapshot_ts, bi AS book_pos, bookmakers[bi + 1] AS bk
  FROM (SELECT *, unnest(range(len(bookmakers))) AS bi FROM odds_payloads
        WHERE http_status = 200 AND bookmakers IS NOT NULL)
), m AS (
  SELECT payload_id, event_id, snapshot_ts, book_pos, bk.key AS book_key, bk.title AS book_title,
         mi AS market_pos, bk.markets[mi + 1] AS mk
  FROM (SELECT *, unnest(range(len(bk.markets))) AS mi FROM b WHERE bk.markets IS NOT NULL)
), o AS (
  SELECT payload_id, event_id, snapshot_ts, book_pos, market_pos, oi AS outcome_pos, book_key, book_title,
         mk.key AS market_key, mk.outcomes[oi + 1] AS oc
  FROM (SELECT *, unnest(range(len(mk.outcomes))) AS oi FROM m WHERE mk.outcomes IS NOT NULL)
), q AS (
  SELECT payload_id, event_id, snapshot_ts, book_pos, market_pos, outcome_pos, market_key,
         oc.name AS name, oc.point AS point, oc.price AS price,
         coalesce(nullif(oc.description, ''), nullif(oc.name, ''), 'Unknown') AS player,
         replace(coalesce(nullif(book_title, ''), nullif(book_key, ''), 'Book'), ' ', '') AS book
  FROM o
  WHERE starts_with(market_key, 'player_') AND oc.price IS NOT NULL AND oc.price <> 0
), firsts AS (
  SELECT *, CAST(trunc(price) AS INTEGER) AS iprice,
         row_number() OVER (PARTITION BY snapshot_ts, event_id, market_key, player, name, point, book
                            ORDER BY payload_id, book_pos, market_pos, outcome_pos) AS rn
  FROM q
), doc AS (
  SELECT body FROM curve_docs ORDER BY published_at DESC, doc_id DESC LIMIT 1
), curves AS (
  SELECT k AS curve_book,
         CAST(json_extract(body, '$."' || k || '".a') AS DOUBLE) AS a,
         CAST(json_extract(body, '$."' || k || '".b') AS DOUBLE) AS b,
         CAST(json_extract(body, '$."' || k || '".c') AS DOUBLE) AS c
  FROM (SELECT body, unnest(json_keys(body)) AS k FROM doc WHERE json_valid(body))
), pooled AS (
  SELECT coalesce(max(a), 0.0) AS a, coalesce(max(b), 0.13) AS b, coalesce(max(c), 0.00033) AS c
  FROM curves WHERE curve_book = '_pooled'
), priced AS (
  SELECT f.snapshot_ts, f.event_id, f.market_key, f.player, f.name, f.point, f.book, f.iprice AS price,
         CASE WHEN f.iprice > 0 THEN 1 + f.iprice / 100.0 ELSE 1 + 100.0 / abs(f.iprice) END AS dec,
         coalesce(cv.a, pl.a) AS a, coalesce(cv.b, pl.b) AS b, coalesce(cv.c, pl.c) AS c
  FROM firsts f CROSS JOIN pooled pl
  LEFT JOIN curves cv ON cv.curve_book = f.book AND cv.curve_book <> '_pooled'
  WHERE f.rn = 1
), fair AS (
  SELECT *, CASE WHEN fo > 0 THEN 100.0 / (fo + 100.0) WHEN fo < 0 THEN abs(fo) / (abs(fo) + 100.0) ELSE 0.0 END AS fp
  FROM (SELECT *, CASE WHEN price >= 0 THEN abs(price) + greatest(a + b * abs(price) + c * abs(price) * abs(price), 0.1 * abs(price))
                       ELSE -(abs(price) - greatest(a + b * abs(price) + c * abs(price) * abs(price), 0.1 * abs(price))) END AS fo
        FROM priced)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_ts, event_id, market_key, player, name, point
                               ORDER BY dec DESC, book) AS br
  FROM fair
), bets AS (
  SELECT snapshot_ts, event_id, market_key, player, name, point,
         CAST(count(*) AS INTEGER) AS n_books,
         max(CASE WHEN br = 1 THEN book END) AS best_book,
         max(CASE WHEN br = 1 THEN price END) AS best_odds,
         max(CASE WHEN br = 1 THEN dec END) AS best_decimal,
         avg(dec) FILTER (WHERE br > 1) AS avg_other,
         avg(fp) FILTER (WHERE br > 1 AND fp > 0 AND isfinite(fp)) AS p_consensus
  FROM ranked GROUP BY ALL
)
SELECT snapshot_ts, event_id, market_key, player, name, point, n_books, best_book, best_odds, best_decimal,
       best_decimal / avg_other AS value_ratio, p_consensus,
       (best_decimal * p_consensus - 1) * 100 AS ev_pct,
       row_number() OVER (ORDER BY (best_decimal * p_consensus - 1) * 100 DESC NULLS LAST,
                          snapshot_ts ASC NULLS FIRST, event_id ASC NULLS FIRST, market_key ASC NULLS FIRST,
                          player ASC NULLS FIRST, name ASC NULLS FIRST, point ASC NULLS FIRST) AS rank
FROM bets
WHERE n_books >= 4
