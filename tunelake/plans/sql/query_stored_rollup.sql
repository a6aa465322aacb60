SELECT row_number() OVER (ORDER BY views DESC, period_start, stateName, page)::INT AS position, *
FROM (
    SELECT date_trunc('week', event_hour)::TIMESTAMP AS period_start, stateName, page,
           count(*) AS views
    FROM dated_views
    WHERE ts IS NOT NULL AND level = 'paid'
    GROUP BY ALL
)
QUALIFY position <= 200
