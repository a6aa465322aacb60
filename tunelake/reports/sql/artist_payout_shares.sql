WITH paid AS (
    SELECT DISTINCT date_trunc('week', date_id)::DATE AS week_start, userId, ts, artist, song
    FROM dated_listens
    WHERE level = 'paid' AND userId IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL
), valued AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY week_start) AS pro_rata,
           1 / count(*) OVER (PARTITION BY week_start, userId)
             / count(DISTINCT userId) OVER (PARTITION BY week_start) AS user_centric
    FROM paid
)
SELECT week_start, artist, count(*) AS listens, count(DISTINCT userId) AS subscribers,
       sum(pro_rata) AS pro_rata_share, sum(user_centric) AS user_centric_share
FROM valued
GROUP BY ALL
