WITH firsts AS (
  SELECT * FROM trip_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
on_time AS (
  SELECT * FROM firsts
  WHERE event_time IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) <= 21600000000)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS date, CAST(count(*) AS BIGINT) AS trip_count,
       sum(request_to_pickup) / count(request_to_pickup) AS avg_wait
FROM on_time GROUP BY 1
