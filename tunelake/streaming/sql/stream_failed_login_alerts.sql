WITH windows AS (
    SELECT DISTINCT userId, ts,
           time_bucket(INTERVAL 5 MINUTE, epoch_ms(ts)) - to_minutes(unnest([0, 5])) AS window_start
    FROM auth_events
    WHERE NOT success AND userId IS NOT NULL AND ts IS NOT NULL
)
SELECT userId, window_start, count(*) AS failures, min(ts) AS first_ts, max(ts) AS last_ts
FROM windows
GROUP BY ALL
HAVING failures >= 5
