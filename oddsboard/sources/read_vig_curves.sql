-- One row per top-level key of every readable curve document, else one built-in pooled row.
WITH ok AS (
  SELECT doc_id, body, unnest(json_keys(body)) AS book FROM (SELECT * FROM curve_docs
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
)
SELECT doc_id, book,
       CAST(json_extract(body, '$."' || book || '".a') AS DOUBLE) AS a,
       CAST(json_extract(body, '$."' || book || '".b') AS DOUBLE) AS b,
       CAST(json_extract(body, '$."' || book || '".c') AS DOUBLE) AS c,
       CAST(json_extract(body, '$."' || book || '".n') AS BIGINT) AS n,
       CAST(json_extract(body, '$."' || book || '".lambda') AS DOUBLE) AS lambda,
       'file' AS source
FROM ok
UNION ALL
SELECT doc_id, '_pooled', 0.0, 0.13, 0.00033, NULL, NULL, 'fallback'
FROM curve_docs WHERE NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
