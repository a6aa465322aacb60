WITH chosen AS (
    SELECT DISTINCT ON (artist_name, title) *
    FROM songs
    ORDER BY song_id, year, key, key_confidence, loudness, song_hotttnesss, tempo
)
SELECT duration, ts, auth, level, city, state, userAgent, gender, registration, stateName, date_id,
       year, key, key_confidence, loudness, song_hotttnesss, tempo, artist_name, song_id, title
FROM dated_listens JOIN chosen ON artist = artist_name AND song = title
WHERE ts IS NOT NULL
