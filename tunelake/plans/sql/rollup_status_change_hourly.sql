SELECT event_hour, level, city, state, stateName, gender, userAgent, registration, count(*) AS count
FROM dated_changes
WHERE ts IS NOT NULL
GROUP BY ALL
