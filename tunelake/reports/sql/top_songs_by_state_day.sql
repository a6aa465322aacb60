SELECT date_id, stateName,
       row_number() OVER (PARTITION BY date_id, stateName
                          ORDER BY count(*) DESC, artist_name, title)::INT AS position,
       artist_name, title, count(*) AS plays
FROM gold_plays
GROUP BY date_id, stateName, artist_name, title
QUALIFY position <= 10
