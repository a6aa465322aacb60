SELECT stateName, level, count(*) AS plays, avg(tempo) AS mean_tempo,
       avg(loudness) AS mean_loudness, avg(song_hotttnesss) AS mean_hotness,
       avg(key_confidence) AS mean_key_confidence
FROM gold_plays
GROUP BY ALL
