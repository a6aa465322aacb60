WITH RECURSIVE heard AS (
    SELECT DISTINCT sessionId, artist, count(DISTINCT sessionId) OVER () AS total
    FROM listen_events
    WHERE sessionId IS NOT NULL AND artist IS NOT NULL
), held AS (
    SELECT sessionId, total, [artist] AS artists FROM heard
    UNION ALL
    SELECT sessionId, total, list_append(artists, artist)
    FROM held JOIN heard USING (sessionId, total)
    WHERE artist > artists[-1] AND len(artists) < 4
    QUALIFY count(*) OVER (PARTITION BY artists, artist) >= greatest(5, total / 1000)
)
SELECT artists, len(artists)::INT AS set_size, count(*) AS baskets, count(*) / total AS support
FROM held
WHERE len(artists) > 1
GROUP BY artists, total
