WITH firsts AS (
  SELECT * FROM trip_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
on_time AS (
  SELECT * FROM firsts
  WHERE event_time IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) <= 21600000000)
SELECT p.Borough AS Pickup_Borough,
       make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000) AS window_start,
       make_timestamp(epoch_us(event_time) // 3600000000 * 3600000000 + 3600000000) AS window_end,
       CAST(count(*) AS BIGINT) AS trip_count
FROM on_time JOIN zone_lookup p ON on_time.pickup_location = p.LocationID
GROUP BY 1, 2, 3
