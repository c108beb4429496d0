-- Home-run ratio of the best raw American price to the mean of the other books' prices.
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
), hr AS (
  SELECT snapshot_ts, regexp_replace(description, '^\s+|\s+$', '', 'g') AS player, CAST(trunc(price) AS INTEGER) AS price, seq,
         replace(array_to_string(list_transform(regexp_extract_all(lower(replace(book_key, '_', ' ')), '[a-z]+|[^a-z]+'),
             lambda p: CASE WHEN regexp_full_match(p, '[a-z]+') THEN upper(p[1]) || p[2:] ELSE p END), ''), ' ', '') || '_Odds' AS book
  FROM flat
  WHERE market_key IN ('batter_home_runs', 'batter_home_runs_alternate') AND lower(name) = 'over' AND point = 0.5
    AND price <> 0 AND coalesce(regexp_replace(description, '^\s+|\s+$', '', 'g'), '') <> ''
), per_book AS (
  SELECT * FROM hr QUALIFY row_number() OVER (PARTITION BY snapshot_ts, player, book ORDER BY price DESC, seq) = 1
)
SELECT snapshot_ts, player, CAST(count(*) AS INTEGER) AS n_books, max(price) AS max_odds,
       CASE WHEN count(*) > 1 AND sum(price) - max(price) <> 0
            THEN max(price) / ((sum(price) - max(price)) / (count(*) - 1.0)) END AS ratio
FROM per_book GROUP BY ALL
