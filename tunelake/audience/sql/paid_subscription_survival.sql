WITH changes AS (
    SELECT userId, ts, bool_or(level = 'paid') AS paid
    FROM (SELECT userId, ts, level FROM status_change_events WHERE level IN ('paid', 'free')
          UNION ALL SELECT userId, ts, 'free' FROM page_view_events WHERE page = 'Cancel Account')
    WHERE userId IS NOT NULL AND ts < epoch_ms(TIMESTAMP '2023-11-13')
    GROUP BY ALL
), periods AS (
    SELECT ts, min(ts) FILTER (NOT paid) OVER (PARTITION BY userId ORDER BY ts DESC) AS end_ts
    FROM changes
    QUALIFY paid AND NOT lag(paid, 1, false) OVER (PARTITION BY userId ORDER BY ts)
), lengths AS (
    SELECT ((coalesce(end_ts, epoch_ms(TIMESTAMP '2023-11-13')) - ts) // 86400000)::INT AS days,
           count(end_ts) AS ended, count(*) - count(end_ts) AS censored
    FROM periods
    GROUP BY ALL
), risks AS (
    SELECT days, sum(ended + censored) OVER (ORDER BY days DESC)::BIGINT AS at_risk, ended, censored
    FROM lengths
)
SELECT *, product(1 - ended / at_risk) OVER (ORDER BY days) AS survival FROM risks
