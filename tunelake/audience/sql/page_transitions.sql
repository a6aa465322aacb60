SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability,
       avg(ms) / 1000 AS mean_seconds
FROM session_moves
GROUP BY from_page, to_page
