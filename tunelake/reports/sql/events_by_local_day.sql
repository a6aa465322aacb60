SELECT kind, wall::DATE AS local_day, hour(wall)::INT AS local_hour, count(*) AS events,
       count(*) FILTER (wall::DATE <> date_id) AS other_utc_day
FROM (SELECT *, timezone('America/New_York', timezone('UTC', epoch_ms(ts))) AS wall FROM all_events)
WHERE ts IS NOT NULL
GROUP BY ALL
