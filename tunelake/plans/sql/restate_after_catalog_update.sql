WITH latest AS (
    SELECT * FROM delivered_songs
    WHERE song_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY song_id)
), both_catalogs AS (
    SELECT *, false AS revised FROM songs
    UNION ALL BY NAME SELECT *, true AS revised FROM latest
    UNION ALL BY NAME SELECT *, true AS revised FROM songs ANTI JOIN latest USING (song_id)
)
SELECT date_id, song_id, artist_name, title, song_hotttnesss,
       count(*) FILTER (NOT revised) AS plays_before, count(*) FILTER (revised) AS plays_after
FROM dated_listens JOIN both_catalogs ON artist = artist_name AND song = title
WHERE ts IS NOT NULL
GROUP BY ALL
HAVING plays_before <> plays_after
