WITH heard AS (
    SELECT userId, date_trunc('week', date_id)::DATE AS week_start,
           date_trunc('week', epoch_ms(min(registration) OVER (PARTITION BY userId)))::DATE
               AS cohort_week
    FROM dated_listens
    WHERE userId IS NOT NULL AND ts IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT userId) AS cohort_users FROM heard GROUP BY ALL
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS week_number, cohort_users,
       count(DISTINCT userId) AS active_users, active_users / cohort_users AS retention
FROM heard JOIN cohorts USING (cohort_week)
WHERE week_start >= cohort_week
GROUP BY cohort_week, week_number, cohort_users
