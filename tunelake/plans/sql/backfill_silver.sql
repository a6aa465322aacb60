SELECT arrival_day, date_id, stateName, count(*) AS row_count
FROM dated_views
GROUP BY ALL
