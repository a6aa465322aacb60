SELECT kind, epoch_ms(received_ts)::DATE AS arrival_day, date_id, stateName, count(*) AS row_count
FROM (SELECT line_id, date_id, stateName FROM silver_lines) JOIN log_lines USING (line_id)
GROUP BY ALL
