SELECT *, failures / nullif(successes + failures, 0) AS failure_rate,
       sum(failures) OVER whole_day
           / nullif(sum(successes + failures) OVER whole_day, 0) AS day_failure_rate
FROM (
    SELECT date_id, stateName, count(*) AS attempts, count(*) FILTER (success) AS successes,
           count(*) FILTER (NOT success) AS failures
    FROM dated_logins
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
WINDOW whole_day AS (PARTITION BY date_id)
