-- Unbroken runs of an event's snapshots in which one book's price on a bet stands out from the others'.
WITH starts AS (
  SELECT event_id, commence FROM (
    SELECT *, TRY_CAST(commence_time AS TIMESTAMPTZ) AS commence FROM sport_events
    WHERE regexp_matches(commence_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$'))
  WHERE commence IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, commence DESC) = 1
), chosen AS (
  SELECT p.* FROM odds_payloads p WHERE p.http_status = 200
  QUALIFY row_number() OVER (PARTITION BY p.event_id, p.snapshot_ts ORDER BY p.payload_id DESC) = 1
), b AS (
  SELECT event_id, sport_key, snapshot_ts, unnest(bookmakers) AS bk FROM chosen
), m AS (
  SELECT event_id, sport_key, snapshot_ts, coalesce(nullif(bk.title, ''), nullif(bk.key, '')) AS book, unnest(bk.markets) AS mk FROM b
), o AS (
  SELECT event_id, sport_key, snapshot_ts, book, mk.key AS market_key, unnest(mk.outcomes) AS oc FROM m
), d AS (
  SELECT event_id, sport_key, snapshot_ts, book, market_key, oc.name AS name, oc.description AS description, oc.point AS point,
         CAST(trunc(oc.price) AS INTEGER) AS price,
         CASE WHEN trunc(oc.price) > 0 THEN 1 + trunc(oc.price) / 100.0 ELSE 1 + 100.0 / abs(trunc(oc.price)) END AS dec
  FROM o WHERE trunc(oc.price) <> 0
), q AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY snapshot_ts, event_id, market_key, name, description, point, book ORDER BY dec DESC, price DESC) = 1
), e AS (
  SELECT q.* FROM q JOIN starts USING (event_id) WHERE CAST(snapshot_ts AS TIMESTAMPTZ) <= commence
), snaps AS (
  SELECT event_id, snapshot_ts, row_number() OVER w AS nth, lead(snapshot_ts) OVER w AS next_ts
  FROM (SELECT DISTINCT event_id, snapshot_ts FROM e) WINDOW w AS (PARTITION BY event_id ORDER BY snapshot_ts)
), v AS (
  SELECT *, count(*) OVER w AS n, dec / nullif((sum(dec) OVER w - dec) / nullif(count(*) OVER w - 1, 0), 0) AS ratio
  FROM e WINDOW w AS (PARTITION BY snapshot_ts, event_id, market_key, name, description, point)
), s AS (
  SELECT v.*, nth, next_ts, nth - row_number() OVER (PARTITION BY event_id, market_key, name, description, point, book ORDER BY nth) AS run
  FROM v JOIN snaps USING (event_id, snapshot_ts) WHERE n >= 4 AND ratio >= 1.02 - 1e-9
), runs AS (
  SELECT event_id, market_key, name, description, point, book, min(snapshot_ts) AS opened_ts, max(snapshot_ts) AS last_ts,
         arg_max(coalesce(next_ts, TIMESTAMP '9999-01-01'), nth) AS closed, count(*) AS n_snapshots, max(ratio) AS peak_ratio
  FROM s GROUP BY event_id, market_key, name, description, point, book, run
)
SELECT r.* EXCLUDE (closed), nullif(closed, TIMESTAMP '9999-01-01') AS closed_ts,
       CASE WHEN closed = TIMESTAMP '9999-01-01' THEN 'open'
            WHEN EXISTS (SELECT 1 FROM e WHERE e.event_id = r.event_id AND e.snapshot_ts = r.closed AND e.market_key = r.market_key
                           AND e.name IS NOT DISTINCT FROM r.name AND e.description IS NOT DISTINCT FROM r.description
                           AND e.point IS NOT DISTINCT FROM r.point AND e.book IS NOT DISTINCT FROM r.book) THEN 'corrected'
            ELSE 'withdrawn' END AS ended
FROM runs r
