WITH playing AS (
    SELECT DISTINCT sessionId, ts, duration FROM listen_events WHERE ts IS NOT NULL AND duration > 0
), levels AS (
    SELECT *, sum(change) OVER (ORDER BY ts)::BIGINT AS level
    FROM (SELECT ts, 1 AS change FROM playing
          UNION ALL SELECT ts + ceil(duration)::BIGINT * 1000, -1 FROM playing)
)
SELECT epoch_ms(ts)::DATE AS date_id, count(*) AS starts, max(level) AS peak,
       first(ts ORDER BY level DESC, ts) AS peak_ts
FROM levels
WHERE change = 1
GROUP BY ALL
