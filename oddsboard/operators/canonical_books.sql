-- Display names of every (book key, title) pair in the payloads for the three board layouts.
WITH pairs AS (
  SELECT DISTINCT bk.key AS book_key, bk.title AS book_title
  FROM (SELECT unnest(bookmakers) AS bk FROM odds_payloads WHERE bookmakers IS NOT NULL)
), titled AS (
  SELECT *,
    array_to_string(list_transform(regexp_extract_all(lower(book_key), '[a-z]+|[^a-z]+'),
        lambda p: CASE WHEN regexp_full_match(p, '[a-z]+') THEN upper(p[1]) || p[2:] ELSE p END), '') AS key_title,
    array_to_string(list_transform(regexp_extract_all(lower(replace(book_key, '_', ' ')), '[a-z]+|[^a-z]+'),
        lambda p: CASE WHEN regexp_full_match(p, '[a-z]+') THEN upper(p[1]) || p[2:] ELSE p END), '') AS spaced_title
  FROM pairs
)
SELECT book_key, book_title,
       replace(coalesce(nullif(book_title, ''), nullif(book_key, ''), 'Book'), ' ', '') AS props_name,
       CASE WHEN key_title = 'Williamhill_Us' THEN 'Caesars' ELSE key_title END AS cfb_name,
       replace(spaced_title, ' ', '') || '_Odds' AS column_name
FROM titled
