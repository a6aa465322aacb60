WITH changes AS (
    SELECT userId, ts AS changed_ts, max(level) AS level_as_of
    FROM status_change_events
    WHERE level IS NOT NULL
    GROUP BY ALL
)
SELECT heard.userId, ts, sessionId, itemInSession, level, level_as_of, changed_ts,
       coalesce(level <> level_as_of, false) AS mismatch
FROM listen_events heard
ASOF LEFT JOIN changes ON heard.userId = changes.userId AND ts >= changed_ts
WHERE heard.userId IS NOT NULL AND ts IS NOT NULL
