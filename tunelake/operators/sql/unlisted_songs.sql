-- The heard songs that the catalog lacks.
SELECT artist, song, count(*) AS listens
FROM listen_events ANTI JOIN songs ON artist = artist_name AND song = title
GROUP BY ALL
