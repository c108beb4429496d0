-- Matched response rows scored on raw American odds: best book, ratio to the others' mean and the 1.10 flag.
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
), books AS (
  SELECT *, CAST(value AS BIGINT) AS price FROM (
    SELECT *, TRY_CAST(value AS BIGINT) AS _ FROM cells WHERE ends_with("column", '_Odds') AND coalesce(value, '') <> '')
), ok AS (
  SELECT response_id, row_no FROM (SELECT response_id, row_no, value FROM cells WHERE ends_with("column", '_Odds') AND coalesce(value, '') <> '')
  GROUP BY 1, 2 HAVING bool_and(regexp_full_match(value, '[+-]?\d+')) AND count(*) >= 2
), scored AS (
  SELECT response_id, row_no, CAST(count(*) AS INTEGER) AS n_books,
         arg_max("column", (CAST(value AS BIGINT), -i)) AS value_col, max(CAST(value AS BIGINT)) AS value_odds,
         (sum(CAST(value AS BIGINT)) - max(CAST(value AS BIGINT))) / (count(*) - 1.0) AS avg_other
  FROM cells JOIN ok USING (response_id, row_no)
  WHERE ends_with("column", '_Odds') AND coalesce(value, '') <> '' GROUP BY 1, 2
), r AS (
  SELECT response_id, row_no,
         CAST(count(*) FILTER (WHERE ends_with("column", '_Odds') AND coalesce(value, '') <> '') AS INTEGER) AS n_quoting,
         max(CASE WHEN "column" = 'normalized_player' THEN value END) AS normalized_player,
         max(CASE WHEN "column" = 'bet_type' THEN value END) AS bet_type,
         max(CASE WHEN "column" = 'player' THEN value END) AS player
  FROM cells GROUP BY 1, 2
)
SELECT r.response_id, r.row_no, r.normalized_player, r.bet_type, r.player,
       r.n_quoting AS n_books, s.value_col AS value_book, CAST(s.value_odds AS INTEGER) AS value_odds, s.avg_other,
       CASE WHEN s.avg_other <> 0 THEN s.value_odds / s.avg_other END AS value,
       s.value_odds >= 1.10 * s.avg_other AS value_flag
FROM r LEFT JOIN scored s USING (response_id, row_no)
