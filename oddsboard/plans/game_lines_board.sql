-- College spreads, totals and moneylines of the default slate time's New York day: best price per line.
WITH lst_asof AS (
  SELECT *, CASE WHEN regexp_full_match(commence_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})') THEN CAST(commence_time AS TIMESTAMPTZ) END AS commence FROM sport_events
), all_ev_asof AS (
  SELECT * FROM lst_asof QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), slate_time AS (
  SELECT coalesce(
    (SELECT max(p.received_at) FROM odds_payloads p JOIN all_ev_asof e USING (event_id)
     WHERE p.sport_key = 'americanfootball_ncaaf' AND p.http_status = 200 AND e.sport_key = 'americanfootball_ncaaf' AND e.commence IS NOT NULL
       AND e.commence >= p.received_at
       AND CAST(timezone('America/New_York', e.commence) AS DATE) = CAST(timezone('America/New_York', p.received_at) AS DATE)),
    (SELECT max(snapshot_ts) FROM odds_payloads WHERE sport_key = 'americanfootball_ncaaf' AND http_status = 200)) AS t
), cur_asof AS (
  SELECT l.* FROM lst_asof l, slate_time WHERE l.listed_at <= slate_time.t
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), slate_asof AS (
  SELECT c.event_id, c.sport_key, c.commence, c.home_team, c.away_team, c.away_team || ' @ ' || c.home_team AS game
  FROM cur_asof c, slate_time
  WHERE c.sport_key = 'americanfootball_ncaaf' AND c.commence IS NOT NULL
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
), gl AS (
  SELECT *, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS low,
         CASE lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) WHEN 'home' THEN home_team WHEN 'away' THEN away_team ELSE regexp_replace(name, '^\s+|\s+$', '', 'g') END AS sel
  FROM sflat WHERE market_key IN ('spreads', 'totals', 'h2h')
), norm AS (
  SELECT *, CASE market_key WHEN 'spreads' THEN 'Spread' WHEN 'totals' THEN 'Total' ELSE 'Moneyline' END AS bet_type,
         CASE WHEN market_key = 'totals' THEN CASE low WHEN 'over' THEN 'Over' ELSE 'Under' END ELSE sel END AS selection,
         CASE WHEN market_key = 'totals' THEN NULL WHEN regexp_replace(sel, '^\s+|\s+$', '', 'g') = regexp_replace(home_team, '^\s+|\s+$', '', 'g') THEN away_team ELSE home_team END AS opponent,
         CASE WHEN market_key = 'h2h' THEN NULL ELSE point END AS line,
         array_to_string(list_transform(regexp_extract_all(lower(book_key), '[a-z]+|[^a-z]+'), lambda p: CASE WHEN regexp_full_match(p, '[a-z]+') THEN upper(p[1]) || p[2:] ELSE p END), '') AS book, CAST(trunc(price) AS INTEGER) AS iprice
  FROM gl
  WHERE ((market_key = 'spreads' AND point IS NOT NULL )
     OR (market_key = 'totals' AND point IS NOT NULL AND low IN ('over', 'under'))
     OR (market_key = 'h2h' AND point IS NULL AND (regexp_replace(sel, '^\s+|\s+$', '', 'g') = regexp_replace(home_team, '^\s+|\s+$', '', 'g') OR regexp_replace(sel, '^\s+|\s+$', '', 'g') = regexp_replace(away_team, '^\s+|\s+$', '', 'g'))))
), nq AS (
  SELECT *, CASE WHEN iprice > 0 THEN 1 + iprice / 100.0 ELSE 1 + 100.0 / abs(iprice) END AS dec,
         min((payload_id, book_pos, market_pos, outcome_pos)) OVER (PARTITION BY event_id, bet_type, selection, line, book) AS first_pos
  FROM norm WHERE iprice <> 0
), per_book AS (
  SELECT * FROM nq QUALIFY row_number() OVER (PARTITION BY event_id, bet_type, selection, line, book
                                              ORDER BY dec DESC, payload_id, book_pos, market_pos, outcome_pos) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id, bet_type, selection, line ORDER BY dec DESC, first_pos) AS br FROM per_book
), bets AS (
  SELECT event_id, any_value(game) AS game, any_value(kickoff_et) AS kickoff_et, bet_type, selection,
         any_value(opponent) AS opponent, line, CAST(count(*) AS INTEGER) AS n_books,
         max(CASE WHEN br = 1 THEN book END) AS best_book, max(CASE WHEN br = 1 THEN iprice END) AS best_odds,
         max(CASE WHEN br = 1 THEN dec END) AS bd, avg(dec) FILTER (WHERE br > 1) AS ao
  FROM ranked GROUP BY event_id, bet_type, selection, line
)
SELECT event_id, game, kickoff_et, bet_type, selection, opponent, line, n_books, best_book, best_odds, round_even(bd, 4) AS best_decimal, round_even(ao, 4) AS avg_other_decimal FROM bets
