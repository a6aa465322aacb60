-- One row per listen with a time and catalog row that names its song.
SELECT *
FROM dated_listens JOIN songs ON artist = artist_name AND song = title
WHERE ts IS NOT NULL
