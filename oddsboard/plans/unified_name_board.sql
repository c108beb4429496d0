-- Best price per bet of the books' own feeds, after short forms of players and teams are replaced where they are clear.
WITH known AS (
  SELECT DISTINCT kind, lower(trim(alias)) AS alias, lower(trim(canonical)) AS canonical FROM name_aliases
), teams AS (
  SELECT DISTINCT event_id, lower(trim(unnest([home_team, away_team]))) AS canonical FROM sport_events
), player AS (
  SELECT alias, min(canonical) AS player FROM known WHERE kind = 'player' GROUP BY 1 HAVING count(*) = 1
), team AS (
  SELECT event_id, alias, min(canonical) AS team FROM known JOIN teams USING (canonical) WHERE kind = 'team' GROUP BY 1, 2 HAVING count(*) = 1
), named AS (
  SELECT q.snapshot_ts, q.event_id, q.market, q.quote_id, q.book, trim(q.name) AS spelling, CAST(trunc(q.price) AS INTEGER) AS price,
         CASE WHEN price > 0 THEN 1 + trunc(price) / 100.0 ELSE 1 + 100.0 / abs(trunc(price)) END AS dec,
         coalesce(CASE q.market WHEN 'anytime_td' THEN p.player WHEN 'h2h' THEN t.team END, lower(trim(q.name))) AS name
  FROM feed_quotes q LEFT JOIN player p ON p.alias = lower(trim(q.name))
  LEFT JOIN team t ON t.event_id = q.event_id AND t.alias = lower(trim(q.name))
  WHERE trunc(q.price) <> 0
), spellings AS (
  SELECT snapshot_ts, event_id, market, name, CAST(count(DISTINCT spelling) AS INTEGER) AS n_spellings FROM named GROUP BY ALL
), per_book AS (
  SELECT * FROM named
  QUALIFY row_number() OVER (PARTITION BY snapshot_ts, event_id, market, name, book ORDER BY CASE market WHEN 'h2h' THEN -dec ELSE 0 END, quote_id) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_ts, event_id, market, name ORDER BY dec DESC, book) AS nth FROM per_book
)
SELECT snapshot_ts, event_id, market, name, any_value(n_spellings) AS n_spellings, CAST(count(*) AS INTEGER) AS n_books,
       max(CASE WHEN nth = 1 THEN book END) AS best_book, max(CASE WHEN nth = 1 THEN price END) AS best_odds,
       max(dec) AS best_decimal, max(dec) / avg(CASE WHEN nth > 1 THEN dec END) AS value_ratio
FROM ranked JOIN spellings USING (snapshot_ts, event_id, market, name) GROUP BY ALL
