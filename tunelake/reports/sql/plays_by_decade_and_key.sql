SELECT *, plays / sum(plays) OVER (PARTITION BY decade) AS decade_share,
       plays / sum(plays) OVER () AS total_share
FROM (
    SELECT if(year > 0, year // 10 * 10, NULL) AS decade, key AS song_key, count(*) AS plays,
           count(DISTINCT song_id) AS song_count
    FROM gold_plays
    GROUP BY ALL
)
