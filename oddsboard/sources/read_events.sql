-- Current row per event: newest listing (then greatest parsed start), start parsed only with a zone.
WITH l AS (
  SELECT *, CASE WHEN regexp_full_match(commence_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})')
                 THEN CAST(commence_time AS TIMESTAMPTZ) END AS commence
  FROM sport_events
), r AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY event_id) AS _n
  FROM l
), n AS (
  SELECT event_id, count(*) AS n_listings
  FROM (SELECT DISTINCT event_id, sport_key, commence_time, home_team, away_team, listed_at FROM sport_events)
  GROUP BY event_id
)
SELECT r.event_id, sport_key, commence, home_team, away_team, listed_at, CAST(n.n_listings AS INTEGER) AS n_listings
FROM r JOIN n USING (event_id) WHERE rn = 1
