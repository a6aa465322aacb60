WITH hours AS (
    SELECT date_id + to_hours(unnest(range(24))) AS event_hour
    FROM (SELECT DISTINCT date_id FROM all_events WHERE ts IS NOT NULL)
), counted AS (
    SELECT event_hour, count(*) FILTER (kind = 'auth') AS logins,
           count(*) FILTER (kind = 'listen') AS listens,
           count(*) FILTER (kind = 'page_view') AS page_views,
           count(*) FILTER (kind = 'status_change') AS level_changes
    FROM hours LEFT JOIN all_events USING (event_hour)
    GROUP BY ALL
)
SELECT *, sum(page_views) OVER (ORDER BY event_hour
                                RANGE INTERVAL 23 HOUR PRECEDING)::BIGINT AS page_views_24h
FROM counted
