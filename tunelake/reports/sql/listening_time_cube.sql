SELECT grouping(date_id, level, gender, stateName)::INT AS total_mask, date_id, level, gender,
       stateName, count(*) AS plays, sum(duration) AS listening_seconds
FROM gold_plays
GROUP BY CUBE (date_id, level, gender, stateName)
HAVING count(*) > 0
