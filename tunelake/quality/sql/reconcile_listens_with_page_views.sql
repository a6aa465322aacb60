SELECT sessionId, itemInSession,
       CASE WHEN bool_and(heard) THEN 'no_page_view'
            WHEN NOT bool_or(heard) THEN 'no_listen'
            WHEN count(DISTINCT (ts, artist, song)) > 1 THEN 'differs' END AS problem,
       count(*) FILTER (heard) AS listen_rows, count(*) FILTER (NOT heard) AS view_rows
FROM (
    SELECT true AS heard, * FROM listen_events
    UNION ALL BY NAME SELECT false AS heard, * FROM page_view_events WHERE page = 'NextSong'
)
WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL
GROUP BY sessionId, itemInSession
HAVING problem IS NOT NULL
