-- Newest snapshot per sport among manifest rows written by the newest manifest write.
WITH m AS (SELECT DISTINCT * FROM snapshot_manifest
           WHERE written_at <= (SELECT max(written_at) FROM snapshot_manifest)),
t AS (SELECT sport_key, max(snapshot_ts) AS snapshot_ts FROM m GROUP BY 1)
SELECT sport_key, snapshot_ts, count(DISTINCT path) AS n_paths, min(written_at) AS first_written_at
FROM m JOIN t USING (sport_key, snapshot_ts) GROUP BY 1, 2
