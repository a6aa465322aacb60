SELECT date_id,
       row_number() OVER (PARTITION BY date_id
                          ORDER BY count(*) DESC, artist, song)::INT AS position,
       artist, song, count(*) AS listens
FROM dated_listens
WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY date_id, artist, song
QUALIFY position <= 10
