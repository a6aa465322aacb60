SELECT date_id, count(*) AS silver_rows, count(*) FILTER (matches = 0) AS unmatched_rows,
       count(*) FILTER (matches > 1) AS multiplied_rows,
       sum(greatest(matches - 1, 0))::BIGINT AS extra_rows, sum(matches)::BIGINT AS gold_rows,
       count(*) - count(stateName) AS unnamed_state_rows
FROM (
    SELECT *, (SELECT count(*) FROM songs WHERE artist_name = artist AND title = song) AS matches
    FROM dated_listens
    WHERE ts IS NOT NULL
)
GROUP BY ALL
