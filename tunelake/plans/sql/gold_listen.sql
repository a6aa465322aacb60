SELECT duration, ts, auth, level, city, state, userAgent, gender, registration, stateName, date_id,
       year, key, key_confidence, loudness, song_hotttnesss, tempo, artist_name, song_id, title
FROM gold_plays
