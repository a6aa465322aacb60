SELECT event_hour, artist_name, stateName, level, year::FLOAT AS year, count(*) AS count
FROM gold_plays
GROUP BY ALL
