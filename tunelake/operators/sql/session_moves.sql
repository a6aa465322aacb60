-- Each request's page, the next one in its session and the milliseconds between them.
SELECT page AS from_page, lead(page) OVER visit AS to_page, lead(ts) OVER visit - ts AS ms
FROM (SELECT DISTINCT sessionId, ts, itemInSession, page FROM page_view_events)
WHERE sessionId IS NOT NULL AND ts IS NOT NULL AND page IS NOT NULL
WINDOW visit AS (PARTITION BY sessionId ORDER BY ts, itemInSession NULLS LAST, page)
