-- Per sport: newest snapshot, its last manifest write, an Eastern label and the distinct batch count.
WITH newest AS (SELECT sport_key, max(snapshot_ts) AS snapshot_ts FROM snapshot_manifest GROUP BY 1),
w AS (
  SELECT m.sport_key, m.snapshot_ts, max(m.written_at) AS updated_at
  FROM snapshot_manifest m JOIN newest n USING (sport_key, snapshot_ts) GROUP BY 1, 2
), c AS (SELECT sport_key, count(DISTINCT path) AS n_batches FROM snapshot_manifest GROUP BY 1)
SELECT w.sport_key, w.snapshot_ts, w.updated_at,
       strftime(timezone('America/New_York', w.updated_at), '%Y-%m-%d %H:%M:%S') || ' ET' AS label, c.n_batches
FROM w JOIN c USING (sport_key)
