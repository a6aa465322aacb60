WITH heard AS (
    SELECT DISTINCT state, artist, userId,
           count(DISTINCT userId) OVER (PARTITION BY artist) AS artist_listeners,
           count(DISTINCT userId) OVER (PARTITION BY state)
               / count(DISTINCT userId) OVER () AS state_part
    FROM listen_events
    WHERE userId IS NOT NULL AND artist IS NOT NULL AND state IS NOT NULL
)
SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY count(*) / artist_listeners DESC,
                                                      count(*) DESC, artist)::INT AS position,
       artist, count(*) AS listeners, artist_listeners,
       count(*) / artist_listeners / state_part AS lift
FROM heard
GROUP BY state, artist, artist_listeners, state_part
HAVING count(*) >= 3
QUALIFY position <= 5
