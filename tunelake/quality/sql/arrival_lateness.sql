WITH ranked AS (
    SELECT *, received_ts - ts AS delay,
           row_number() OVER (PARTITION BY kind, date_id ORDER BY delay) AS place,
           count(*) OVER (PARTITION BY kind, date_id) AS total
    FROM all_events
    WHERE ts IS NOT NULL
)
SELECT kind, date_id, count(*) AS events, count(*) FILTER (delay < 0) AS ahead,
       count(*) FILTER (epoch_ms(received_ts) > date_id + INTERVAL '1 day 10 min') AS missed_close,
       count(DISTINCT arrival_day) AS arrival_days,
       min(delay) FILTER (place * 100 >= total * 50) AS p50_delay_ms,
       min(delay) FILTER (place * 100 >= total * 99) AS p99_delay_ms,
       max(delay) AS max_delay_ms
FROM ranked
GROUP BY ALL
