-- Home-run quotes of adjacent-text pages: a name line directly followed by a signed price line, both consumed.
WITH RECURSIVE pl AS (
  SELECT page_id, book, list_transform(string_split(text, chr(10)), lambda l: regexp_replace(l, '^\s+|\s+$', '', 'g')) AS ls
  FROM book_pages WHERE layout = 'adjacent' AND text IS NOT NULL
), scan(page_id, pos) AS (
  SELECT page_id, 1 FROM pl
  UNION ALL
  SELECT s.page_id,
         CASE WHEN NOT (pl.ls[s.pos] = '' OR contains(pl.ls[s.pos], 'More wagers') OR contains(pl.ls[s.pos], 'Show more'))
                   AND s.pos + 1 <= len(pl.ls) AND regexp_full_match(pl.ls[s.pos + 1], '[+-]\d+')
              THEN s.pos + 2 ELSE s.pos + 1 END
  FROM scan s JOIN pl USING (page_id) WHERE s.pos <= len(pl.ls)
), adjacent AS (
  SELECT s.page_id, CAST(s.pos - 1 AS INTEGER) AS line_no, pl.book, pl.ls[s.pos] AS player, CAST(pl.ls[s.pos + 1] AS INTEGER) AS odds
  FROM scan s JOIN pl USING (page_id)
  WHERE s.pos <= len(pl.ls)
    AND NOT (pl.ls[s.pos] = '' OR contains(pl.ls[s.pos], 'More wagers') OR contains(pl.ls[s.pos], 'Show more'))
    AND s.pos + 1 <= len(pl.ls) AND regexp_full_match(pl.ls[s.pos + 1], '[+-]\d+')
)
SELECT * FROM adjacent
