WITH latest AS (
    SELECT * EXCLUDE (line_id)
    FROM delivered_songs
    WHERE song_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY song_id)
)
SELECT *, if(song_id IN (SELECT song_id FROM songs), 'updated', 'inserted') AS action FROM latest
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM songs ANTI JOIN latest USING (song_id)
