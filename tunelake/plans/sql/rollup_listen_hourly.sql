SELECT event_hour, artist_name, title, auth, level, city, state, stateName, gender, song_id,
       year::FLOAT AS year, userAgent, registration, duration, key::FLOAT AS key, key_confidence,
       loudness, song_hotttnesss, tempo, count(*) AS count
FROM gold_plays
GROUP BY ALL
