SELECT sessionId, min(userId) AS userId, min(ts) AS start_ts, max(ts) AS end_ts,
       count(DISTINCT (ts, itemInSession, page)) AS requests,
       count(DISTINCT (ts, itemInSession)) FILTER (page = 'NextSong') AS song_requests,
       first(page ORDER BY ts, itemInSession, page) AS entry_page,
       last(page ORDER BY ts, itemInSession, page) AS exit_page
FROM page_view_events
WHERE sessionId IS NOT NULL AND ts IS NOT NULL
GROUP BY sessionId
