-- Subscription changes with their state's name and their UTC hour, day and arrival day.
SELECT *,
       date_trunc('hour', epoch_ms(ts)) AS event_hour,
       epoch_ms(ts)::DATE AS date_id,
       epoch_ms(received_ts)::DATE AS arrival_day
FROM status_change_events LEFT JOIN state_names USING (state)
