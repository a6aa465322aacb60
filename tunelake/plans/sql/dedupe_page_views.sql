SELECT ts, sessionId, itemInSession, userId, page, first_received_ts, copies
FROM (
    SELECT * EXCLUDE (received_ts), min(received_ts) AS first_received_ts, count(*) AS copies
    FROM page_view_events
    GROUP BY ALL
)
