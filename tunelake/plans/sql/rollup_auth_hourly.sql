SELECT event_hour, level, city, state, stateName, gender, success::VARCHAR AS success, userAgent,
       registration, count(*) AS count
FROM dated_logins
WHERE ts IS NOT NULL
GROUP BY ALL
