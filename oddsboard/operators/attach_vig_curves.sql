-- Margin-curve coefficients of every props book: its own curve, else pooled, else built-in.
WITH doc AS (
  SELECT body FROM curve_docs ORDER BY published_at DESC, doc_id DESC LIMIT 1
), curves AS (
  SELECT k AS curve_book,
         CAST(json_extract(body, '$."' || k || '".a') AS DOUBLE) AS a,
         CAST(json_extract(body, '$."' || k || '".b') AS DOUBLE) AS b,
         CAST(json_extract(body, '$."' || k || '".c') AS DOUBLE) AS c
  FROM (SELECT body, unnest(json_keys(body)) AS k FROM (SELECT * FROM doc WHERE json_valid(body)))
), books AS (
  SELECT DISTINCT replace(coalesce(nullif(bk.title, ''), nullif(bk.key, ''), 'Book'), ' ', '') AS book
  FROM (SELECT unnest(bookmakers) AS bk FROM odds_payloads WHERE bookmakers IS NOT NULL)
)
SELECT book, coalesce(cv.a, pl.a, 0.0) AS a, coalesce(cv.b, pl.b, 0.13) AS b, coalesce(cv.c, pl.c, 0.00033) AS c,
       CASE WHEN cv.curve_book IS NOT NULL THEN 'book' WHEN pl.curve_book IS NOT NULL THEN 'pooled' ELSE 'builtin' END AS curve_source
FROM books LEFT JOIN (SELECT * FROM curves WHERE curve_book = '_pooled') pl ON true
LEFT JOIN curves cv ON cv.curve_book = books.book
