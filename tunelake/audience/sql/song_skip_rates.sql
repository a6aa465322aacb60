WITH heard AS (
    SELECT DISTINCT sessionId, ts, artist, song, duration
    FROM listen_events
    WHERE sessionId IS NOT NULL AND ts IS NOT NULL
), followed AS (
    SELECT *, min(ts) OVER (PARTITION BY sessionId ORDER BY ts
                            RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - ts AS gap_ms
    FROM heard
)
SELECT artist, song, count(*) AS judged, count(*) FILTER (gap_ms < 500 * duration) AS skips,
       skips / judged AS skip_rate
FROM followed
WHERE gap_ms IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL AND duration > 0
GROUP BY artist, song
