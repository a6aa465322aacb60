WITH heard AS (
    SELECT DISTINCT userId, ts, date_id, artist, song, duration
    FROM dated_listens
    WHERE userId IS NOT NULL AND ts IS NOT NULL
), favorites AS (
    SELECT userId, list(artist ORDER BY listens DESC, artist)[:3] AS top_artists
    FROM (SELECT userId, artist, count(*) AS listens FROM heard GROUP BY ALL)
    WHERE artist IS NOT NULL
    GROUP BY userId
), streaks AS (
    SELECT *, date_id - dense_rank() OVER (PARTITION BY userId ORDER BY date_id)::INT AS streak
    FROM heard
)
SELECT userId, count(*) AS listens,
       coalesce(sum(duration) FILTER (duration > 0), 0) AS listening_seconds,
       count(DISTINCT artist) AS artist_count, coalesce(any_value(top_artists), []) AS top_artists,
       count(DISTINCT date_id)::INT AS active_days, max(days)::INT AS longest_streak
FROM (SELECT *, count(DISTINCT date_id) OVER (PARTITION BY userId, streak) AS days FROM streaks)
LEFT JOIN favorites USING (userId)
GROUP BY userId
