-- Stored college boards ranked by expected return, pairing opposite sides after the coverage filter.
WITH bl AS (
  SELECT board_id, profile, string_split(body, chr(10)) AS ls FROM board_files WHERE profile IN ('cfb')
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
), rr AS (
  SELECT *, row_number() OVER (PARTITION BY board_id, row_no ORDER BY price DESC, col_pos) AS pr FROM q
), rs AS (
  SELECT board_id, row_no, CAST(count(*) AS INTEGER) AS n_books,
         max(CASE WHEN pr = 1 THEN book END) AS best_book, max(CASE WHEN pr = 1 THEN price END) AS best_odds,
         max(CASE WHEN pr = 1 THEN dec END) AS best_decimal
  FROM rr GROUP BY 1, 2
), survivors AS (SELECT * FROM rs WHERE n_books >= 3),
qs AS (SELECT q.* FROM q JOIN survivors USING (board_id, row_no)), cls AS (
  SELECT b.*, lower(regexp_replace(bet_type_c, '^\s+|\s+$', '', 'g')) AS bl,
         TRY_CAST(regexp_replace(line_c, '^\s+|\s+$', '', 'g') AS DOUBLE) AS line_num
  FROM bets b
), cls2 AS (
  SELECT *, CASE WHEN contains(bl, 'total') OR contains(bl, 'over') OR contains(bl, 'under') THEN 'Total'
                 WHEN contains(bl, 'money') THEN 'Moneyline' ELSE 'Spread' END AS market,
         CASE WHEN regexp_matches(bet_type_c, '(?i)\b(over|under)\b')
              THEN upper(regexp_extract(lower(bet_type_c), '\b(over|under)\b', 1)[1]) || regexp_extract(lower(bet_type_c), '\b(over|under)\b', 1)[2:]
              WHEN regexp_replace(selection_c, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(selection_c, '^\s+|\s+$', '', 'g') END AS side
  FROM cls
), classified AS (
  SELECT *, CASE WHEN market = 'Spread' THEN abs(round_even(2 * line_num, 0) / 2) WHEN market = 'Total' THEN line_num END AS pair_key
  FROM cls2
), pq AS (
  SELECT q.board_id, q.row_no, q.book, q.price, c.game_c AS game, c.market, c.side, c.pair_key, c.opponent_c AS opponent
  FROM qs q JOIN classified c USING (board_id, row_no)
), cand AS (
  SELECT a.board_id, a.row_no, a.book, a.price, r.row_no AS r_row, r.price AS r_price
  FROM pq a JOIN pq r ON r.board_id = a.board_id AND r.game = a.game AND r.market = a.market AND r.book = a.book
   AND r.row_no <> a.row_no
  WHERE CASE WHEN a.market = 'Total' THEN r.pair_key = a.pair_key
               AND ((lower(trim(a.side)) = 'over' AND lower(trim(r.side)) = 'under') OR (lower(trim(a.side)) = 'under' AND lower(trim(r.side)) = 'over'))
             WHEN coalesce(regexp_replace(a.opponent, '^\s+|\s+$', '', 'g'), '') <> ''
               THEN lower(regexp_replace(r.side, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(a.opponent, '^\s+|\s+$', '', 'g'))
                    AND (a.market = 'Moneyline' OR r.pair_key = a.pair_key)
             ELSE r.side IS DISTINCT FROM a.side AND (a.market = 'Moneyline' OR r.pair_key = a.pair_key) END
), paired AS (
  SELECT pq.board_id, pq.row_no, pq.book, pq.price, p.r_row AS partner_row, p.r_price AS partner_price
  FROM pq LEFT JOIN (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY board_id, row_no, book ORDER BY r_row) = 1) p
    USING (board_id, row_no, book)
), dv AS (
  SELECT *, CASE WHEN partner_price IS NOT NULL AND price * partner_price < 0 THEN 'pair_mean'
                 WHEN partner_price IS NOT NULL AND price * partner_price > 0 AND pp > 0 AND pp < 1 THEN 'pair_prob'
                 ELSE 'curve' END AS fair_method
  FROM (SELECT *, ip / (ip + ip2) AS pp FROM (
          SELECT *, CASE WHEN price > 0 THEN 100.0 / (price + 100) ELSE abs(price) / (abs(price) + 100.0) END AS ip,
                    CASE WHEN partner_price > 0 THEN 100.0 / (partner_price + 100) WHEN partner_price < 0 THEN abs(partner_price) / (abs(partner_price) + 100.0) END AS ip2
          FROM paired))
), dv2 AS (
  SELECT *, CASE fair_method
      WHEN 'pair_mean' THEN sign(price) * (abs(price) + abs(partner_price)) / 2.0
      WHEN 'pair_prob' THEN CASE WHEN abs(pp - 0.5) <= 1e-9 THEN 100.0 WHEN pp < 0.5 THEN 100.0 / pp - 100.0 ELSE -100.0 * pp / (1 - pp) END
      ELSE CASE WHEN price >= 0 THEN abs(price) + greatest(-33.854 + 0.3313 * abs(price) + 0.0001 * abs(price) * abs(price), 0.1 * abs(price))
                ELSE -(abs(price) - greatest(-33.854 + 0.3313 * abs(price) + 0.0001 * abs(price) * abs(price), 0.1 * abs(price))) END END AS fair_odds
  FROM dv
), fairq AS (
  SELECT *, CASE WHEN fair_odds > 0 THEN 100.0 / (fair_odds + 100) WHEN fair_odds < 0 THEN abs(fair_odds) / (abs(fair_odds) + 100) ELSE 0.0 END AS fair_prob
  FROM dv2
), cons AS (
  SELECT f.board_id, f.row_no, list_reduce(list(f.fair_prob ORDER BY f.book) FILTER (WHERE f.fair_prob > 0 AND isfinite(f.fair_prob)), lambda a, b: a + b)
         / count(*) FILTER (WHERE f.fair_prob > 0 AND isfinite(f.fair_prob)) AS p_consensus
  FROM fairq f JOIN survivors s USING (board_id, row_no) WHERE f.book <> s.best_book GROUP BY 1, 2
), out AS (
  SELECT s.board_id, s.row_no, c.game_c AS game, c.market, c.side, s.n_books, s.best_book, s.best_odds, s.best_decimal,
         k.p_consensus, (s.best_decimal * k.p_consensus - 1) * 100 AS ev_pct
  FROM survivors s JOIN classified c USING (board_id, row_no) LEFT JOIN cons k USING (board_id, row_no)
)
SELECT *, row_number() OVER (ORDER BY ev_pct DESC NULLS LAST, board_id, row_no) AS rank FROM out
