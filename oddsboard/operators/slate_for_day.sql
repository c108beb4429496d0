-- Each sport's New York calendar-day slate at its default slate time, started games included.
WITH lst_a0 AS (
  SELECT *, CASE WHEN regexp_full_match(commence_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})') THEN CAST(commence_time AS TIMESTAMPTZ) END AS commence FROM sport_events
), all_ev_a0 AS (
  SELECT * FROM lst_a0 QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), a0 AS (
  SELECT coalesce(
    (SELECT max(p.received_at) FROM odds_payloads p JOIN all_ev_a0 e USING (event_id)
     WHERE p.sport_key = 'americanfootball_nfl' AND p.http_status = 200 AND e.sport_key = 'americanfootball_nfl' AND e.commence IS NOT NULL
       AND e.commence >= p.received_at
       AND CAST(timezone('America/New_York', e.commence) AS DATE) = CAST(timezone('America/New_York', p.received_at) AS DATE)),
    (SELECT max(snapshot_ts) FROM odds_payloads WHERE sport_key = 'americanfootball_nfl' AND http_status = 200)) AS t
), cur_a0 AS (
  SELECT l.* FROM lst_a0 l, a0 WHERE l.listed_at <= a0.t
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), slate_a0 AS (
  SELECT c.event_id, c.sport_key, c.commence, c.home_team, c.away_team, c.away_team || ' @ ' || c.home_team AS game
  FROM cur_a0 c, a0
  WHERE c.sport_key = 'americanfootball_nfl' AND c.commence IS NOT NULL
    AND c.commence BETWEEN timezone('America/New_York', CAST(CAST(timezone('America/New_York', a0.t) AS DATE) AS TIMESTAMP))
                       AND timezone('America/New_York', CAST(CAST(timezone('America/New_York', a0.t) AS DATE) AS TIMESTAMP) + INTERVAL '23:59:59')
),
lst_a1 AS (
  SELECT *, CASE WHEN regexp_full_match(commence_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})') THEN CAST(commence_time AS TIMESTAMPTZ) END AS commence FROM sport_events
), all_ev_a1 AS (
  SELECT * FROM lst_a1 QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), a1 AS (
  SELECT coalesce(
    (SELECT max(p.received_at) FROM odds_payloads p JOIN all_ev_a1 e USING (event_id)
     WHERE p.sport_key = 'basketball_nba' AND p.http_status = 200 AND e.sport_key = 'basketball_nba' AND e.commence IS NOT NULL
       AND e.commence >= p.received_at
       AND CAST(timezone('America/New_York', e.commence) AS DATE) = CAST(timezone('America/New_York', p.received_at) AS DATE)),
    (SELECT max(snapshot_ts) FROM odds_payloads WHERE sport_key = 'basketball_nba' AND http_status = 200)) AS t
), cur_a1 AS (
  SELECT l.* FROM lst_a1 l, a1 WHERE l.listed_at <= a1.t
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), slate_a1 AS (
  SELECT c.event_id, c.sport_key, c.commence, c.home_team, c.away_team, c.away_team || ' @ ' || c.home_team AS game
  FROM cur_a1 c, a1
  WHERE c.sport_key = 'basketball_nba' AND c.commence IS NOT NULL
    AND c.commence BETWEEN timezone('America/New_York', CAST(CAST(timezone('America/New_York', a1.t) AS DATE) AS TIMESTAMP))
                       AND timezone('America/New_York', CAST(CAST(timezone('America/New_York', a1.t) AS DATE) AS TIMESTAMP) + INTERVAL '23:59:59')
),
lst_a2 AS (
  SELECT *, CASE WHEN regexp_full_match(commence_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})') THEN CAST(commence_time AS TIMESTAMPTZ) END AS commence FROM sport_events
), all_ev_a2 AS (
  SELECT * FROM lst_a2 QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), a2 AS (
  SELECT coalesce(
    (SELECT max(p.received_at) FROM odds_payloads p JOIN all_ev_a2 e USING (event_id)
     WHERE p.sport_key = 'americanfootball_ncaaf' AND p.http_status = 200 AND e.sport_key = 'americanfootball_ncaaf' AND e.commence IS NOT NULL
       AND e.commence >= p.received_at
       AND CAST(timezone('America/New_York', e.commence) AS DATE) = CAST(timezone('America/New_York', p.received_at) AS DATE)),
    (SELECT max(snapshot_ts) FROM odds_payloads WHERE sport_key = 'americanfootball_ncaaf' AND http_status = 200)) AS t
), cur_a2 AS (
  SELECT l.* FROM lst_a2 l, a2 WHERE l.listed_at <= a2.t
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), slate_a2 AS (
  SELECT c.event_id, c.sport_key, c.commence, c.home_team, c.away_team, c.away_team || ' @ ' || c.home_team AS game
  FROM cur_a2 c, a2
  WHERE c.sport_key = 'americanfootball_ncaaf' AND c.commence IS NOT NULL
    AND c.commence BETWEEN timezone('America/New_York', CAST(CAST(timezone('America/New_York', a2.t) AS DATE) AS TIMESTAMP))
                       AND timezone('America/New_York', CAST(CAST(timezone('America/New_York', a2.t) AS DATE) AS TIMESTAMP) + INTERVAL '23:59:59')
),
lst_a3 AS (
  SELECT *, CASE WHEN regexp_full_match(commence_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})') THEN CAST(commence_time AS TIMESTAMPTZ) END AS commence FROM sport_events
), all_ev_a3 AS (
  SELECT * FROM lst_a3 QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), a3 AS (
  SELECT coalesce(
    (SELECT max(p.received_at) FROM odds_payloads p JOIN all_ev_a3 e USING (event_id)
     WHERE p.sport_key = 'baseball_mlb' AND p.http_status = 200 AND e.sport_key = 'baseball_mlb' AND e.commence IS NOT NULL
       AND e.commence >= p.received_at
       AND CAST(timezone('America/New_York', e.commence) AS DATE) = CAST(timezone('America/New_York', p.received_at) AS DATE)),
    (SELECT max(snapshot_ts) FROM odds_payloads WHERE sport_key = 'baseball_mlb' AND http_status = 200)) AS t
), cur_a3 AS (
  SELECT l.* FROM lst_a3 l, a3 WHERE l.listed_at <= a3.t
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) = 1
), slate_a3 AS (
  SELECT c.event_id, c.sport_key, c.commence, c.home_team, c.away_team, c.away_team || ' @ ' || c.home_team AS game
  FROM cur_a3 c, a3
  WHERE c.sport_key = 'baseball_mlb' AND c.commence IS NOT NULL
    AND c.commence BETWEEN timezone('America/New_York', CAST(CAST(timezone('America/New_York', a3.t) AS DATE) AS TIMESTAMP))
                       AND timezone('America/New_York', CAST(CAST(timezone('America/New_York', a3.t) AS DATE) AS TIMESTAMP) + INTERVAL '23:59:59')
)
SELECT event_id, sport_key, commence, home_team, away_team, game FROM slate_a0
UNION ALL
SELECT event_id, sport_key, commence, home_team, away_team, game FROM slate_a1
UNION ALL
SELECT event_id, sport_key, commence, home_team, away_team, game FROM slate_a2
UNION ALL
SELECT event_id, sport_key, commence, home_team, away_team, game FROM slate_a3
