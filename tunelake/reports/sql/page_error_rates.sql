SELECT event_hour, page, method, count(*) AS views,
       count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       (client_errors + server_errors) / nullif(count(status), 0) AS error_rate,
       first(status ORDER BY alike DESC, status)
           FILTER (status BETWEEN 400 AND 599) AS top_error_status
FROM (
    SELECT *, count(*) OVER (PARTITION BY event_hour, page, method, status) AS alike
    FROM dated_views
)
WHERE ts IS NOT NULL
GROUP BY event_hour, page, method
