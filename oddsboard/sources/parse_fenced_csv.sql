-- Long trimmed cells of the CSV tables fenced inside stored matcher responses.
WITH c AS (
  SELECT response_id,
         regexp_replace(CASE WHEN contains(text, '```csv') THEN split_part(substr(text, strpos(text, '```csv') + 6), '```', 1) WHEN contains(text, '```') THEN split_part(substr(text, strpos(text, '```') + 3), '```', 1) ELSE text END, '^\s+|\s+$', '', 'g') AS content
  FROM match_responses
), l AS (
  SELECT response_id, list_filter(string_split(content, chr(10)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g') <> '') AS ls FROM c
), t AS (
  SELECT response_id, list_transform(list_transform(regexp_extract_all(',' || ls[1], ',("(?:[^"]|"")*"|[^,]*)', 1), lambda v: CASE WHEN len(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"') THEN replace(v[2:-2], '""', '"') ELSE v END), lambda h: regexp_replace(h, '^\s+|\s+$', '', 'g')) AS header, ls FROM l
), dl AS (
  SELECT response_id, header, generate_subscripts(ls, 1) - 1 AS row_no, unnest(ls) AS line FROM t WHERE len(header) >= 2
), dr AS (
  SELECT response_id, header, CAST(row_no AS INTEGER) AS row_no, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda v: CASE WHEN len(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"') THEN replace(v[2:-2], '""', '"') ELSE v END) AS cells FROM dl WHERE row_no >= 1
), cells AS (
  SELECT response_id, row_no, header[i + 1] AS "column", regexp_replace(cells[i + 1], '^\s+|\s+$', '', 'g') AS value, i
  FROM (SELECT *, unnest(range(len(header))) AS i FROM dr)
)
SELECT response_id, row_no, "column", value FROM cells
