SELECT * EXCLUDE (line_id)
FROM delivered_songs
