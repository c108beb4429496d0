-- Extracted home-run quotes, pages and players per book and UTC fetch day.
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
), apl AS (
  SELECT page_id, book, string_split(text, chr(10)) AS ls FROM book_pages WHERE layout = 'anchored' AND text IS NOT NULL
), aln AS (
  SELECT page_id, book, generate_subscripts(ls, 1) - 1 AS line_no, unnest(ls) AS raw FROM apl
), t AS (
  SELECT *, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS line FROM aln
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
), mp AS (
  SELECT page_id, book, string_split_regex(html, '<[A-Za-z][^>]*class="(?:[^"]*\s)?player-name(?:\s[^"]*)?"[^>]*>') AS parts
  FROM book_pages WHERE layout = 'markup' AND html IS NOT NULL
), blocks AS (
  SELECT page_id, book, generate_subscripts(parts, 1) - 2 AS block_no, unnest(parts) AS part FROM mp
), rowed AS (
  SELECT page_id, book, block_no, regexp_replace(regexp_extract(part, '^([^<]*)', 1), '^\s+|\s+$', '', 'g') AS player,
         string_split_regex(part, '<[A-Za-z][^>]*class="(?:[^"]*\s)?market-row(?:\s[^"]*)?"[^>]*>')[1] AS blk
  FROM blocks WHERE block_no >= 0
), markup AS (
  SELECT page_id, CAST(block_no AS INTEGER) AS block_no, book, player,
         TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(regexp_extract(blk, '<[A-Za-z][^>]*class="(?:[^"]*\s)?option-value(?:\s[^"]*)?"[^>]*>([^<]*)<', 1), '^\s+|\s+$', '', 'g'), '[+-]?\d+')
                       THEN regexp_replace(regexp_extract(blk, '<[A-Za-z][^>]*class="(?:[^"]*\s)?option-value(?:\s[^"]*)?"[^>]*>([^<]*)<', 1), '^\s+|\s+$', '', 'g') END AS INTEGER) AS odds
  FROM rowed WHERE contains(regexp_extract(blk, '<[A-Za-z][^>]*class="(?:[^"]*\s)?option-name(?:\s[^"]*)?"[^>]*>([^<]*)<', 1), 'O 0.5')
), quotes AS (
  SELECT page_id, line_no AS position, book, player, '1+ HR' AS bet_type, odds FROM anchored
  UNION ALL SELECT page_id, line_no, book, player, 'to hit 1+ HR', odds FROM adjacent
  UNION ALL SELECT page_id, block_no, book, player, 'O 0.5 HR', odds FROM markup WHERE odds IS NOT NULL
), pages AS (
  SELECT p.page_id, p.book, CAST(p.fetched_at AS DATE) AS fetch_day, count(q.page_id) AS nq
  FROM book_pages p LEFT JOIN quotes q USING (page_id)
  WHERE p.layout IN ('anchored', 'adjacent', 'markup') GROUP BY 1, 2, 3
)
SELECT g.book, g.fetch_day, count(*) AS n_pages, sum(nq) AS n_quotes,
       (SELECT count(DISTINCT q.player) FROM quotes q JOIN book_pages p USING (page_id)
        WHERE p.book = g.book AND CAST(p.fetched_at AS DATE) = g.fetch_day) AS n_players,
       count(*) FILTER (WHERE nq = 0) AS empty_pages
FROM pages g GROUP BY 1, 2
