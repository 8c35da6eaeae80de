WITH firsts AS (
  SELECT * FROM trip_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
SELECT business, CAST(date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS trip_count, sum(rideshare_profit) AS profit_sum, sum(driver_total_pay) AS driver_pay_sum
FROM firsts WHERE event_time IS NOT NULL GROUP BY 1, 2
