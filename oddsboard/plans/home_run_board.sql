-- Best over-0.5 home-run price per player over the default slate time's New York day, flagged at 1.10.
WITH lst_asof AS (
  SELECT *, CASE WHEN regexp_full_match(commence_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})') THEN CAST(commence_time AS TIMESTAMPTZ) END AS commence FROM sport_events
), all_ev_asof AS (
  SELECT * FROM lst_asof QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), slate_time AS (
  SELECT coalesce(
    (SELECT max(p.received_at) FROM odds_payloads p JOIN all_ev_asof e USING (event_id)
     WHERE p.sport_key = 'baseball_mlb' AND p.http_status = 200 AND e.sport_key = 'baseball_mlb' AND e.commence IS NOT NULL
       AND e.commence >= p.received_at
       AND CAST(timezone('America/New_York', e.commence) AS DATE) = CAST(timezone('America/New_York', p.received_at) AS DATE)),
    (SELECT max(snapshot_ts) FROM odds_payloads WHERE sport_key = 'baseball_mlb' AND http_status = 200)) AS t
), cur_asof AS (
  SELECT l.* FROM lst_asof l, slate_time WHERE l.listed_at <= slate_time.t
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), slate_asof AS (
  SELECT c.event_id, c.sport_key, c.commence, c.home_team, c.away_team, c.away_team || ' @ ' || c.home_team AS game
  FROM cur_asof c, slate_time
  WHERE c.sport_key = 'baseball_mlb' AND c.commence IS NOT NULL
    AND c.commence BETWEEN timezone('America/New_York', CAST(CAST(timezone('America/New_York', slate_time.t) AS DATE) AS TIMESTAMP))
                       AND timezone('America/New_York', CAST(CAST(timezone('America/New_York', slate_time.t) AS DATE) AS TIMESTAMP) + INTERVAL '23:59:59')
), chosen AS (
  SELECT p.* FROM odds_payloads p JOIN slate_asof s USING (event_id), slate_time
  WHERE p.http_status = 200 AND p.received_at <= slate_time.t
  QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY p.snapshot_ts DESC, p.payload_id DESC) = 1
), b AS (
  SELECT payload_id, event_id, bi AS book_pos, bookmakers[bi + 1] AS bk
  FROM (SELECT *, unnest(range(len(bookmakers))) AS bi FROM chosen WHERE bookmakers IS NOT NULL)
), m AS (
  SELECT *, bk.key AS book_key, bk.title AS book_title, mi AS market_pos, bk.markets[mi + 1] AS mk
  FROM (SELECT *, unnest(range(len(bk.markets))) AS mi FROM b WHERE bk.markets IS NOT NULL)
), o AS (
  SELECT *, oi AS outcome_pos, mk.key AS market_key, mk.outcomes[oi + 1] AS oc
  FROM (SELECT *, unnest(range(len(mk.outcomes))) AS oi FROM m WHERE mk.outcomes IS NOT NULL)
), sflat AS (
  SELECT o.payload_id, o.event_id, o.book_pos, o.market_pos, o.outcome_pos, o.book_key, o.book_title, o.market_key,
         oc.name AS name, oc.description AS description, oc.price AS price, oc.point AS point,
         s.home_team, s.away_team, s.game, s.commence,
         strftime(timezone('America/New_York', s.commence), '%Y-%m-%d %H:%M') || ' ET' AS kickoff_et
  FROM o JOIN slate_asof s USING (event_id)
  WHERE oc.price IS NOT NULL AND oc.price <> 0
), hr AS (
  SELECT *, regexp_replace(description, '^\s+|\s+$', '', 'g') AS player, replace(array_to_string(list_transform(regexp_extract_all(lower(replace(book_key, '_', ' ')), '[a-z]+|[^a-z]+'), lambda p: CASE WHEN regexp_full_match(p, '[a-z]+') THEN upper(p[1]) || p[2:] ELSE p END), ''), ' ', '') || '_Odds' AS book, CAST(trunc(price) AS INTEGER) AS iprice FROM sflat
  WHERE market_key IN ('batter_home_runs', 'batter_home_runs_alternate') AND lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) = 'over' AND point = 0.5
    AND coalesce(regexp_replace(description, '^\s+|\s+$', '', 'g'), '') <> ''
), per_book AS (
  SELECT * FROM hr WHERE iprice <> 0
  QUALIFY row_number() OVER (PARTITION BY player, book ORDER BY iprice DESC, payload_id, book_pos, market_pos, outcome_pos) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player ORDER BY iprice DESC, payload_id, book_pos, market_pos, outcome_pos) AS br FROM per_book
), bets AS (
  SELECT player, CAST(count(*) AS INTEGER) AS n_books, max(CASE WHEN br = 1 THEN book END) AS best_book,
         max(iprice) AS best_odds, CASE WHEN count(*) > 1 AND sum(iprice) - max(iprice) <> 0
                                        THEN max(iprice) / ((sum(iprice) - max(iprice)) / (count(*) - 1.0)) END AS ratio
  FROM ranked GROUP BY player
)
SELECT player, 'To Hit 1+ HR' AS bet_type, n_books, best_book, best_odds, round_even(ratio, 4) AS value,
       coalesce(ratio >= 1.10, false) AS value_flag
FROM bets
