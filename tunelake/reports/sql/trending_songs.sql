WITH daily AS (
    SELECT date_id, artist_name, title, count(*) AS plays FROM gold_plays GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(sum(past.plays), 0)::BIGINT AS prior_plays
    FROM daily this
    LEFT JOIN daily past ON past.artist_name = this.artist_name AND past.title = this.title
                        AND this.date_id - past.date_id BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT date_id,
       row_number() OVER (PARTITION BY date_id
                          ORDER BY 7 * plays - prior_plays DESC,
                                   artist_name, title)::INT AS position,
       artist_name, title, plays, prior_plays
FROM compared
WHERE 7 * plays > prior_plays
QUALIFY position <= 20
