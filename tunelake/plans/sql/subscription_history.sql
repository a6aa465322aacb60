WITH decided AS (
    SELECT userId, ts, max(level) AS level
    FROM status_change_events
    WHERE userId IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY ALL
), openings AS (
    FROM decided QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userId ORDER BY ts)
)
SELECT userId, ts AS valid_from, lead(ts) OVER (PARTITION BY userId ORDER BY ts) AS valid_to, level,
       valid_to IS NULL AS is_current
FROM openings
