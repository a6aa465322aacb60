SELECT event_hour, stateName, level, page, status, count(*) AS count
FROM dated_views
WHERE ts IS NOT NULL
GROUP BY ALL
