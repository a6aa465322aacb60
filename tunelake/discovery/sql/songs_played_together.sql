WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist, song) AS sessions
    FROM (SELECT DISTINCT sessionId, artist, song FROM listen_events)
    WHERE sessionId IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
)
SELECT this.artist, this.song,
       row_number() OVER (PARTITION BY this.artist, this.song
                          ORDER BY count(*) DESC, other.artist, other.song)::INT AS position,
       other.artist AS other_artist, other.song AS other_song, count(*) AS shared_sessions,
       count(*) / sqrt(max(this.sessions * other.sessions)) AS cosine
FROM heard this JOIN heard other USING (sessionId)
WHERE this.artist <> other.artist OR this.song <> other.song
GROUP BY this.artist, this.song, other.artist, other.song
HAVING count(*) >= 2
QUALIFY position <= 10
