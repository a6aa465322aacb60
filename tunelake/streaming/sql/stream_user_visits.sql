WITH marked AS (
    SELECT userId, ts, page, ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000 AS opens
    FROM page_view_events
    WHERE userId IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userId ORDER BY ts) AS visit FROM marked
)
SELECT userId, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS views,
       count(*) FILTER (page = 'NextSong') AS song_views
FROM numbered
GROUP BY userId, visit
