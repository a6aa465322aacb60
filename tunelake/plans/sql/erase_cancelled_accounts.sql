WITH accounts AS (SELECT userId FROM page_view_events WHERE page = 'Cancel Account'),
     sessions AS (SELECT sessionId FROM all_events SEMI JOIN accounts USING (userId))
SELECT kind, arrival_day, count(*) AS rows_before,
       count(*) FILTER (userId IN (FROM accounts)
                        OR userId IS NULL AND sessionId IN (FROM sessions)) AS rows_erased,
       rows_before - rows_erased AS rows_after
FROM all_events
GROUP BY kind, arrival_day
