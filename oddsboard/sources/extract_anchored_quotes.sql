-- Home-run quotes of anchored-text pages: the line before a 'Total:' line names the player, a '1+' line is followed by the price.
WITH pl AS (
  SELECT page_id, book, string_split(text, chr(10)) AS ls FROM book_pages WHERE layout = 'anchored' AND text IS NOT NULL
), ln AS (
  SELECT page_id, book, generate_subscripts(ls, 1) - 1 AS line_no, unnest(ls) AS raw FROM pl
), t AS (
  SELECT *, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS line FROM ln
), t2 AS (
  SELECT *, lag(line) OVER w AS prev, lead(line) OVER w AS nxt FROM t WINDOW w AS (PARTITION BY page_id ORDER BY line_no)
), s AS (
  SELECT *, CASE WHEN contains(line, 'Total:') AND line_no > 0 THEN coalesce(prev, '') END AS sets FROM t2
), c AS (
  SELECT *, last_value(sets IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY line_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS player FROM s
), anchored AS (
  SELECT page_id, CAST(line_no AS INTEGER) AS line_no, book, player, CAST(nxt AS INTEGER) AS odds FROM c
  WHERE starts_with(line, '1+') AND regexp_full_match(nxt, '[+-]?\d+') AND coalesce(player, '') <> ''
)
SELECT * FROM anchored
