WITH places AS (
    SELECT DISTINCT userId, ts, radians(lon) AS east, radians(lat) AS north
    FROM page_view_events
    WHERE userId IS NOT NULL AND ts IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
), moves AS (
    SELECT userId, ts, (ts - lag(ts) OVER trip) / 3600000 AS hours,
           sin((north - lag(north) OVER trip) / 2) ^ 2
               + cos(north) * cos(lag(north) OVER trip)
               * sin((east - lag(east) OVER trip) / 2) ^ 2 AS haversine,
           2 * 6371 * asin(sqrt(least(greatest(haversine, 0), 1))) AS km
    FROM places
    WINDOW trip AS (PARTITION BY userId ORDER BY ts, east, north)
)
SELECT userId, epoch_ms(ts)::DATE AS date_id, count(*) AS jumps, max(km) AS max_km,
       min(ts) AS first_jump_ts
FROM moves
WHERE km > 500 AND km > 900 * hours
GROUP BY ALL
