WITH enriched AS (__ENRICHED_TRIPS__),
dated AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month_start FROM enriched WHERE date IS NOT NULL),
marked AS (
  SELECT *, epoch_us(received_at) < epoch_us(month_start + INTERVAL 1 MONTH + INTERVAL 7 DAY) AS in_time FROM dated
)
SELECT business, month_start,
       CAST(count(*) FILTER (in_time) AS BIGINT) AS closed_trips, CAST(count(*) AS BIGINT) AS final_trips,
       CAST(sum(rideshare_profit) FILTER (in_time) AS DOUBLE) AS closed_profit,
       CAST(sum(rideshare_profit) AS DOUBLE) AS final_profit,
       CAST(sum(driver_total_pay) FILTER (in_time) AS DOUBLE) AS closed_driver_pay,
       CAST(sum(driver_total_pay) AS DOUBLE) AS final_driver_pay
FROM marked GROUP BY business, month_start
