SELECT epoch_ms(timestamp_ms)::DATE AS event_date, count(*) AS event_count,
       epoch_ms(min(timestamp_ms)) AS first_event, epoch_ms(max(timestamp_ms)) AS last_event
FROM shop_events
WHERE timestamp_ms IS NOT NULL
GROUP BY event_date
