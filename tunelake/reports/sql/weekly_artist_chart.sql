WITH ranked AS (
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start
                              ORDER BY count(*) DESC, artist_name)::INT AS position,
           artist_name, count(*) AS plays, count(DISTINCT title) AS titles
    FROM (SELECT *, date_trunc('week', date_id)::DATE AS week_start FROM gold_plays)
    GROUP BY week_start, artist_name
)
SELECT this.*,
       min(past.position) FILTER (past.week_start = this.week_start - 7) AS previous_position,
       (count(*) FILTER (past.position <= 100))::INT AS weeks_on_chart
FROM ranked this
JOIN ranked past ON past.artist_name = this.artist_name AND past.week_start <= this.week_start
WHERE this.position <= 100
GROUP BY ALL
