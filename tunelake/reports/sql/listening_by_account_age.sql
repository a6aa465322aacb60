SELECT *, listens / sum(listens) OVER (PARTITION BY week_start) AS week_share
FROM (
    SELECT date_trunc('week', date_id)::DATE AS week_start,
           CASE WHEN registration IS NULL OR registration > ts THEN 'unknown'
                WHEN (ts - registration) // 86400000 < 7 THEN 'week'
                WHEN (ts - registration) // 86400000 < 30 THEN 'month'
                WHEN (ts - registration) // 86400000 < 365 THEN 'year'
                ELSE 'older' END AS age_band,
           count(*) AS listens, count(*) FILTER (level = 'paid') AS paid_listens,
           sum(duration) AS listening_seconds
    FROM dated_listens
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
