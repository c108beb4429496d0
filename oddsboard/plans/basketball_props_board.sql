-- Basketball ladder props (over leg only) and double-doubles for the default slate time's New York day.
WITH lst_asof AS (
  SELECT *, CASE WHEN regexp_full_match(commence_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})') THEN CAST(commence_time AS TIMESTAMPTZ) END AS commence FROM sport_events
), all_ev_asof AS (
  SELECT * FROM lst_asof QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), slate_time AS (
  SELECT coalesce(
    (SELECT max(p.received_at) FROM odds_payloads p JOIN all_ev_asof e USING (event_id)
     WHERE p.sport_key = 'basketball_nba' AND p.http_status = 200 AND e.sport_key = 'basketball_nba' AND e.commence IS NOT NULL
       AND e.commence >= p.received_at
       AND CAST(timezone('America/New_York', e.commence) AS DATE) = CAST(timezone('America/New_York', p.received_at) AS DATE)),
    (SELECT max(snapshot_ts) FROM odds_payloads WHERE sport_key = 'basketball_nba' AND http_status = 200)) AS t
), cur_asof AS (
  SELECT l.* FROM lst_asof l, slate_time WHERE l.listed_at <= slate_time.t
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), slate_asof AS (
  SELECT c.event_id, c.sport_key, c.commence, c.home_team, c.away_team, c.away_team || ' @ ' || c.home_team AS game
  FROM cur_asof c, slate_time
  WHERE c.sport_key = 'basketball_nba' AND c.commence IS NOT NULL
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
), t AS (
  SELECT f.*, l.stat_group, l.rungs, coalesce(TRY_CAST(nullif(regexp_extract(name, '(\d+)\+', 1), '') AS BIGINT), TRY_CAST(nullif(regexp_extract(description, '(\d+)\+', 1), '') AS BIGINT), CAST(ceil(point - 1e-9) AS BIGINT)) AS target
  FROM sflat f JOIN threshold_ladders l ON l.market_key = f.market_key AND l.sport_key = 'basketball_nba'
  WHERE (book_title IS NULL OR book_title NOT IN ('BetOnline.ag', 'Bally Bet', 'Fliff', 'ReBet', 'betPARX'))
), legs AS (
  SELECT payload_id, book_pos, market_pos, outcome_pos, game AS event, stat_group,
         coalesce(nullif(description, ''), nullif(name, ''), 'Unknown') AS player, replace(coalesce(nullif(book_title, ''), nullif(book_key, ''), 'Book'), ' ', '') AS book,
         CAST(trunc(price) AS INTEGER) AS iprice,
         CASE WHEN market_key = 'player_double_double' THEN 'Yes' ELSE CAST(target AS VARCHAR) END AS threshold
  FROM t
  WHERE CAST(trunc(price) AS INTEGER) <> 0
    AND ((market_key = 'player_double_double' AND lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) = 'yes')
         OR (rungs IS NOT NULL AND list_contains(rungs, target)
             AND coalesce(CASE WHEN coalesce(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') = '' THEN contains(lower(regexp_replace(description, '^\s+|\s+$', '', 'g')), 'over')
                               ELSE contains(lower(regexp_replace(name, '^\s+|\s+$', '', 'g')), 'over') END, false)))
), fq AS (
  SELECT * FROM legs QUALIFY row_number() OVER (PARTITION BY event, player, stat_group, threshold, book
                                                ORDER BY payload_id, book_pos, market_pos, outcome_pos) = 1
), fr AS (
  SELECT *, row_number() OVER (PARTITION BY event, player, stat_group, threshold ORDER BY dec DESC, book) AS br
  FROM (SELECT *, CASE WHEN iprice > 0 THEN 1 + iprice / 100.0 ELSE 1 + 100.0 / abs(iprice) END AS dec FROM fq)
)
SELECT event, player, stat_group, threshold, CAST(count(*) AS INTEGER) AS n_books,
       max(CASE WHEN br = 1 THEN book END) AS best_book, max(CASE WHEN br = 1 THEN iprice END) AS best_odds,
       max(CASE WHEN br = 1 THEN dec END) AS best_decimal, avg(dec) FILTER (WHERE br > 1) AS avg_other,
       max(CASE WHEN br = 1 THEN dec END) / avg(dec) FILTER (WHERE br > 1) AS value_ratio
FROM fr GROUP BY ALL
