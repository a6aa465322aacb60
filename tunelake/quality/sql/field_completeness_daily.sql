SELECT kind, arrival_day, field, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count
FROM (
    SELECT kind, arrival_day,
           unnest(['ts', 'sessionId', 'userId', 'level', 'city', 'state', 'userAgent', 'gender',
                   'registration']) AS field,
           unnest([ts::TEXT, sessionId::TEXT, userId::TEXT, level, city, state, userAgent, gender,
                   registration::TEXT]) AS value
    FROM all_events
)
GROUP BY ALL
