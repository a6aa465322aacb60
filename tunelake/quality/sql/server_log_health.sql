WITH timed AS (
    SELECT *, epoch(date_trunc('minute', epoch_ms(received_ts)))::BIGINT // 60 AS minute
    FROM judged_lines
), spaced AS (
    SELECT *, coalesce(lead(minute) OVER (PARTITION BY log_dir ORDER BY minute), max(minute) OVER ())
                  AS next_minute
    FROM timed
), days AS (
    SELECT DISTINCT arrival_day AS day, epoch(arrival_day)::BIGINT // 60 AS dawn FROM timed
)
SELECT log_dir, day AS arrival_day,
       count(*) FILTER (known_kind AND spaced.arrival_day = day) AS event_lines,
       count(reason) FILTER (known_kind AND spaced.arrival_day = day) AS bad_lines,
       greatest(max(least(next_minute, dawn + 1440) - minute - 1), 0) AS longest_silence_minutes
FROM spaced JOIN days ON day >= spaced.arrival_day AND dawn <= next_minute
GROUP BY log_dir, day
