WITH named AS (
    SELECT 'listens' AS series, date_id, event_hour, ts FROM dated_listens
    UNION ALL
    SELECT 'server_errors', date_id, event_hour, ts FROM dated_views
    WHERE status BETWEEN 500 AND 599
    UNION ALL
    SELECT 'failed_logins', date_id, event_hour, ts FROM dated_logins WHERE NOT success
), hours AS (
    SELECT series, date_id + to_hours(unnest(range(24))) AS event_hour
    FROM (SELECT DISTINCT series, date_id FROM named WHERE ts IS NOT NULL)
), counted AS (
    SELECT series, event_hour, count(ts) AS events
    FROM hours LEFT JOIN named USING (series, event_hour)
    GROUP BY ALL
)
SELECT *,
       median(events) OVER (
           PARTITION BY series, hour(event_hour) ORDER BY event_hour
           RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS baseline,
       CASE WHEN events > 3 * baseline + 10 THEN 'spike'
            WHEN baseline > 3 * events + 10 THEN 'drop'
            ELSE 'normal' END AS verdict
FROM counted
