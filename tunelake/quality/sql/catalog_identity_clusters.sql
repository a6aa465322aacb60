WITH RECURSIVE named AS (
    SELECT DISTINCT song_id, lower(trim(artist_name, ' ')) AS artist,
           lower(trim(title, ' ')) AS song
    FROM songs
    WHERE song_id IS NOT NULL
), reach AS (
    SELECT song_id, song_id AS reached FROM named
    UNION
    SELECT reach.song_id, other.song_id
    FROM reach
    JOIN named ON named.song_id = reached
    JOIN named other USING (artist, song)
)
SELECT song_id, min(reached) AS canonical_id, count(DISTINCT reached) AS cluster_size
FROM reach
GROUP BY ALL
