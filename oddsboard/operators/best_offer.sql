-- Best book, American and decimal odds per prop bet; ties go to the code-point-first book.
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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_ts, event_id, market_key, player, name, point ORDER BY dec DESC, book) AS br FROM firsts
), bets AS (
  SELECT snapshot_ts, event_id, market_key, player, name, point, CAST(count(*) AS INTEGER) AS n_books,
         max(CASE WHEN br = 1 THEN book END) AS best_book, max(CASE WHEN br = 1 THEN price END) AS best_odds,
         max(CASE WHEN br = 1 THEN dec END) AS best_decimal, avg(dec) FILTER (WHERE br > 1) AS avg_other
         
  FROM ranked GROUP BY ALL
)
SELECT snapshot_ts, event_id, market_key, player, name, point, best_book, best_odds, best_decimal FROM bets
