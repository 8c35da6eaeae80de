WITH firsts AS (
  SELECT * FROM trip_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
means AS (
  SELECT time_of_day, sum(driver_total_pay) / count(driver_total_pay) AS pay, sum(trip_length) / count(trip_length) AS len
  FROM firsts WHERE time_of_day IS NOT NULL GROUP BY 1)
SELECT time_of_day, CASE WHEN len <> 0 THEN pay / len END AS average_earning_per_mile FROM means
