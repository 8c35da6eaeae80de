WITH firsts AS (
  SELECT * FROM trip_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
SELECT *, CAST((epoch_us(received_at) - epoch_us(event_time)) // 1000000 AS BIGINT) AS delay_seconds
FROM firsts
WHERE event_time IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) > 21600000000
