-- Best price per bet and snapshot before the game, against the mean price of the bet's last snapshot.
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
), r AS (
  SELECT q.*, row_number() OVER (PARTITION BY snapshot_ts, event_id, market_key, name, description, point ORDER BY dec DESC, book) AS nth
  FROM q JOIN starts USING (event_id) WHERE CAST(snapshot_ts AS TIMESTAMPTZ) <= commence
), bets AS (
  SELECT snapshot_ts, event_id, market_key, name, description, point, CAST(count(*) AS INTEGER) AS n_books,
         max(CASE WHEN nth = 1 THEN book END) AS best_book, max(CASE WHEN nth = 1 THEN price END) AS best_odds,
         max(dec) AS best_decimal, max(dec) / avg(CASE WHEN nth > 1 THEN dec END) AS value_ratio, avg(dec) AS mean_decimal
  FROM r GROUP BY ALL
), closed AS (
  SELECT *, last_value(snapshot_ts) OVER w AS close_ts, last_value(mean_decimal) OVER w AS close_decimal FROM bets
  WINDOW w AS (PARTITION BY event_id, market_key, name, description, point ORDER BY snapshot_ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT * EXCLUDE (mean_decimal), (best_decimal / close_decimal - 1) * 100 AS clv_pct FROM closed WHERE snapshot_ts < close_ts
