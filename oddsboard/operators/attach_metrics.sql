-- Per-row metrics of every stored board row, rows without quotes included.
WITH bl AS (
  SELECT board_id, profile, string_split(body, chr(10)) AS ls FROM board_files 
), ln AS (
  SELECT board_id, profile, unnest(ls) AS line, generate_subscripts(ls, 1) AS i FROM bl
), last_line AS (
  SELECT board_id, greatest(coalesce(max(i) FILTER (WHERE line <> ''), 1), 1) AS last_i FROM ln GROUP BY 1
), hdr AS (
  SELECT board_id, profile, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda v: CASE WHEN len(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"') THEN replace(v[2:-2], '""', '"') ELSE v END) AS header FROM ln WHERE i = 1
), drows AS (
  SELECT ln.board_id, CAST(ln.i - 1 AS INTEGER) AS row_no, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda v: CASE WHEN len(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"') THEN replace(v[2:-2], '""', '"') ELSE v END) AS fields
  FROM ln JOIN last_line USING (board_id) WHERE ln.i >= 2 AND ln.i <= last_i
), rowcells AS (
  SELECT h.board_id, h.profile, d.row_no, h.header, d.fields, unnest(range(len(h.header))) AS ci
  FROM hdr h JOIN drows d USING (board_id)
), cells AS (
  SELECT board_id, profile, row_no, CAST(ci + 1 AS INTEGER) AS col_pos, header[ci + 1] AS "column", fields[ci + 1] AS value
  FROM rowcells
), kept AS (
  SELECT board_id, "column" FROM cells
  WHERE "column" <> '' AND NOT starts_with("column", 'Unnamed')
  GROUP BY 1, 2 HAVING count(*) FILTER (WHERE coalesce(value, '') <> '') > 0
), rows_ AS (
  SELECT board_id, profile, row_no,
         max(CASE WHEN "column" = 'event' THEN value END) AS event_c, max(CASE WHEN "column" = 'game' THEN value END) AS game_c,
         max(CASE WHEN "column" = 'group' THEN value END) AS group_c, max(CASE WHEN "column" = 'bet_type' THEN value END) AS bet_type_c,
         max(CASE WHEN "column" = 'player' THEN value END) AS player_c, max(CASE WHEN "column" = 'selection' THEN value END) AS selection_c,
         max(CASE WHEN "column" = 'line' THEN value END) AS line_c, max(CASE WHEN "column" = 'opponent' THEN value END) AS opponent_c,
         max(CASE WHEN "column" = 'normalized_player' THEN value END) AS normalized_player_c
  FROM cells GROUP BY 1, 2, 3
), bets AS (
  SELECT *, CASE WHEN profile IN ('nfl', 'nba') THEN event_c ELSE game_c END AS event,
         CASE WHEN profile IN ('nfl', 'nba') THEN group_c ELSE regexp_replace(bet_type_c, '^\s+|\s+$', '', 'g') END AS "group"
  FROM rows_
), quotes AS (
  SELECT c.board_id, c.profile, c.row_no, c.col_pos,
         CASE WHEN c.profile IN ('cfb_v1', 'mlb') THEN c."column"[1:-6] ELSE c."column" END AS book,
         CAST(trunc(CAST(regexp_replace(c.value, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS INTEGER) AS price
  FROM cells c JOIN kept k USING (board_id, "column")
  WHERE regexp_full_match(c.value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
    AND CASE WHEN c.profile IN ('nfl', 'nba') THEN c."column" NOT IN ('event', 'player', 'group', 'threshold')
             WHEN c.profile = 'cfb' THEN c."column" NOT IN ('game', 'kickoff_et', 'bet_type', 'selection', 'opponent', 'line')
             ELSE ends_with(c."column", '_Odds') AND len(c."column") > 5 END
), q AS (
  SELECT *, CASE WHEN price > 0 THEN 1 + price / 100.0 ELSE 1 + 100.0 / abs(price) END AS dec
  FROM quotes WHERE price <> 0
), qr AS (
  SELECT *, row_number() OVER (PARTITION BY board_id, row_no ORDER BY dec DESC, book) AS br FROM q
), metrics AS (
  SELECT board_id, row_no, CAST(count(*) AS INTEGER) AS n_books,
         max(CASE WHEN br = 1 THEN book END) AS best_book, max(CASE WHEN br = 1 THEN price END) AS best_odds,
         max(CASE WHEN br = 1 THEN dec END) AS best_decimal, list_reduce(list(dec ORDER BY book) FILTER (WHERE br > 1), lambda a, b: a + b) / count(*) FILTER (WHERE br > 1) AS avg_other,
         max(dec) AS top_dec
  FROM qr GROUP BY 1, 2
), am AS (
  SELECT b.board_id, b.profile, b.row_no, b.event, b."group", b.player_c, coalesce(m.n_books, 0) AS n_books,
         m.best_book, m.best_odds, m.best_decimal, m.avg_other, m.best_decimal / m.avg_other AS value_ratio
  FROM bets b LEFT JOIN metrics m USING (board_id, row_no)
)
SELECT board_id, row_no, n_books, best_book, best_odds, best_decimal, avg_other, value_ratio FROM am
