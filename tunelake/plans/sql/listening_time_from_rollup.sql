SELECT date_trunc('week', event_hour)::TIMESTAMP AS period_start, stateName, level,
       count(*) AS plays, sum(duration) AS listening_seconds, avg(tempo) AS mean_tempo
FROM gold_plays
GROUP BY ALL
