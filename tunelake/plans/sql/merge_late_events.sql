SELECT *,
       CASE late_count WHEN 0 THEN 'kept' WHEN count THEN 'inserted' ELSE 'updated' END AS action
FROM (
    SELECT event_hour, level, state, page, count(*) AS count,
           count(*) FILTER (arrival_day > date_id) AS late_count
    FROM dated_views
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
