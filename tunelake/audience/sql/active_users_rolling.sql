WITH active AS (
    SELECT DISTINCT userId, date_id AS day, min(date_id) OVER (PARTITION BY userId) AS first_day
    FROM dated_views
    WHERE userId IS NOT NULL AND ts IS NOT NULL
)
SELECT date_id, count(*) FILTER (day = date_id) AS daily_users,
       count(DISTINCT userId) FILTER (day > date_id - 7) AS weekly_users,
       count(DISTINCT userId) AS monthly_users, count(*) FILTER (first_day = date_id) AS new_users
FROM (SELECT DISTINCT day AS date_id FROM active)
JOIN active ON day BETWEEN date_id - 27 AND date_id
GROUP BY ALL
