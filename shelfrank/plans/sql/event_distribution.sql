SELECT event, count(*) AS event_count,
       round_even(10000 * count(*) / sum(count(*)) OVER (), 0) / 100 AS percentage
FROM shop_events
WHERE event IS NOT NULL
GROUP BY event
