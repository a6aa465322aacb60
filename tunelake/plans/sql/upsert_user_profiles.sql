SELECT userId, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_max(level, (ts, level)) AS level,
       arg_max(city, (ts, city)) AS city,
       arg_max(state, (ts, state)) AS state,
       arg_max(gender, (ts, gender)) AS gender,
       arg_max(registration, (ts, registration)) AS registration
FROM page_view_events
WHERE userId IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
