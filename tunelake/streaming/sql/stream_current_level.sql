SELECT userId, arg_max(level, (ts, level)) AS level, max(ts) AS changed_ts,
       min(ts) FILTER (level = 'paid') AS first_paid_ts
FROM status_change_events
WHERE userId IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
GROUP BY userId
