-- Distinct absolute game-page addresses linked from stored index pages.
WITH a AS (
  SELECT page_id, regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)', 1) AS host,
         unnest(regexp_extract_all(html, '<a\b[^>]*>')) AS tag
  FROM book_pages WHERE layout = 'game_index' AND html IS NOT NULL
)
SELECT DISTINCT page_id, host || regexp_extract(tag, 'href\s*=\s*"([^"]*)"', 1) AS game_url
FROM a WHERE regexp_matches(tag, 'class\s*=\s*"(?:[^"]*\s)?game-link(?:\s[^"]*)?"')
  AND regexp_extract(tag, 'href\s*=\s*"([^"]*)"', 1) <> ''
