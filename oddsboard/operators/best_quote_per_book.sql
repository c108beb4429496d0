-- Each book's best college game-line quote per bet and snapshot; the earlier quote wins ties.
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
), lst AS (
  SELECT *, CASE WHEN regexp_full_match(commence_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})')
                 THEN CAST(commence_time AS TIMESTAMPTZ) END AS commence
  FROM sport_events
), ev AS (
  SELECT event_id, sport_key AS ev_sport, commence, home_team, away_team, away_team || ' @ ' || home_team AS game,
         strftime(timezone('America/New_York', commence), '%Y-%m-%d %H:%M') || ' ET' AS kickoff_et
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) AS rn FROM lst)
  WHERE rn = 1
), gl AS (
  SELECT f.*, ev.home_team, ev.away_team, regexp_replace(name, '^\s+|\s+$', '', 'g') AS nm, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS low,
         CASE lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) WHEN 'home' THEN ev.home_team WHEN 'away' THEN ev.away_team ELSE regexp_replace(name, '^\s+|\s+$', '', 'g') END AS sel
  FROM flat f JOIN ev USING (event_id) WHERE f.market_key IN ('spreads', 'totals', 'h2h')
), norm AS (
  SELECT *, CASE market_key WHEN 'spreads' THEN 'Spread' WHEN 'totals' THEN 'Total' ELSE 'Moneyline' END AS bet_type,
         CASE WHEN market_key = 'totals' THEN CASE low WHEN 'over' THEN 'Over' ELSE 'Under' END ELSE sel END AS selection,
         CASE WHEN market_key = 'totals' THEN NULL
              WHEN regexp_replace(sel, '^\s+|\s+$', '', 'g') = regexp_replace(home_team, '^\s+|\s+$', '', 'g') THEN away_team ELSE home_team END AS opponent,
         CASE WHEN market_key = 'h2h' THEN NULL ELSE point END AS line
  FROM gl
  WHERE (market_key = 'spreads' AND point IS NOT NULL)
     OR (market_key = 'totals' AND point IS NOT NULL AND low IN ('over', 'under'))
     OR (market_key = 'h2h' AND point IS NULL AND (regexp_replace(sel, '^\s+|\s+$', '', 'g') = regexp_replace(home_team, '^\s+|\s+$', '', 'g') OR regexp_replace(sel, '^\s+|\s+$', '', 'g') = regexp_replace(away_team, '^\s+|\s+$', '', 'g')))
), lq AS (
  SELECT *, CAST(trunc(price) AS INTEGER) AS iprice,
         CASE WHEN book_key IS NULL THEN NULL ELSE
           CASE WHEN array_to_string(list_transform(regexp_extract_all(lower(book_key), '[a-z]+|[^a-z]+'),
                  lambda p: CASE WHEN regexp_full_match(p, '[a-z]+') THEN upper(p[1]) || p[2:] ELSE p END), '') = 'Williamhill_Us'
                THEN 'Caesars'
                ELSE array_to_string(list_transform(regexp_extract_all(lower(book_key), '[a-z]+|[^a-z]+'),
                  lambda p: CASE WHEN regexp_full_match(p, '[a-z]+') THEN upper(p[1]) || p[2:] ELSE p END), '') END END AS book
  FROM norm WHERE price <> 0
), lbest AS (
  SELECT *, min(seq) OVER (PARTITION BY snapshot_ts, event_id, bet_type, selection, line, book) AS first_seq
  FROM (SELECT *, CASE WHEN iprice > 0 THEN 1 + iprice / 100.0 ELSE 1 + 100.0 / abs(iprice) END AS dec FROM lq)
  QUALIFY row_number() OVER (PARTITION BY snapshot_ts, event_id, bet_type, selection, line, book ORDER BY dec DESC, seq) = 1
)
SELECT snapshot_ts, event_id, bet_type, selection, line, book, iprice AS price, seq, first_seq FROM lbest
