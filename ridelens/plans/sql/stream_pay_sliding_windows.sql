WITH firsts AS (
  SELECT * FROM trip_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
on_time AS (
  SELECT * FROM firsts
  WHERE event_time IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) <= 21600000000),
windows AS (
  SELECT business, driver_total_pay,
         (epoch_us(event_time) // 21600000000 - k) * 21600000000 AS start_us
  FROM on_time, range(0, 4) AS r(k))
SELECT business, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 86400000000) AS window_end,
       CAST(count(*) AS BIGINT) AS trip_count, sum(driver_total_pay) AS pay_sum
FROM windows GROUP BY business, start_us
