WITH cells AS (
    SELECT isodow(event_hour)::INT AS weekday, hour(event_hour)::INT AS hour_of_day,
           count(*) AS plays, list(tempo ORDER BY tempo) FILTER (tempo > 0) AS tempos
    FROM gold_plays
    GROUP BY ALL
)
SELECT weekday, hour_of_day, plays,
       tempos[(len(tempos) * 10 + 99) // 100] AS p10_tempo,
       tempos[(len(tempos) * 50 + 99) // 100] AS p50_tempo,
       tempos[(len(tempos) * 90 + 99) // 100] AS p90_tempo
FROM cells
