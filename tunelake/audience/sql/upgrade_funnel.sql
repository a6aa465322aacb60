WITH RECURSIVE tries AS (
    SELECT userId, ts,
           CASE WHEN page = 'NextSong' AND level = 'free' THEN 1
                WHEN page = 'Upgrade' THEN 2
                WHEN page = 'Submit Upgrade' THEN 3
                WHEN page = 'NextSong' AND level = 'paid' THEN 4 END AS step
    FROM page_view_events
    WHERE userId IS NOT NULL AND ts IS NOT NULL
), reached AS (
    SELECT userId, step, min(ts) AS ts, NULL::BIGINT AS ms FROM tries WHERE step = 1 GROUP BY ALL
    UNION ALL
    SELECT userId, tries.step, min(tries.ts), min(tries.ts - reached.ts)
    FROM reached JOIN tries USING (userId)
    WHERE tries.step = reached.step + 1 AND tries.ts > reached.ts
    GROUP BY ALL
)
SELECT step, count(userId) AS users,
       count(userId) / nullif(lag(count(userId)) OVER (ORDER BY step), 0) AS conversion,
       avg(ms) / 1000 AS mean_seconds
FROM (SELECT unnest([1, 2, 3, 4]) AS step) LEFT JOIN reached USING (step)
GROUP BY step
