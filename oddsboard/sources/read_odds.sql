-- Every payload once, with its status and counts of books and outcomes.
SELECT payload_id, event_id, sport_key, snapshot_ts, http_status,
       CASE WHEN http_status = 200 AND coalesce(len(bookmakers), 0) > 0 THEN 'ok'
            WHEN http_status = 200 THEN 'empty' ELSE 'failed' END AS status,
       CAST(coalesce(len(bookmakers), 0) AS INTEGER) AS n_books,
       CAST(coalesce(list_sum(list_transform(bookmakers,
            lambda bk: coalesce(list_sum(list_transform(bk.markets, lambda mk: coalesce(len(mk.outcomes), 0))), 0))), 0) AS BIGINT) AS n_outcomes
FROM odds_payloads
