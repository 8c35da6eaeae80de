-- Monthly figures over all trip files at once.
WITH enriched AS (__ENRICHED_TRIPS__)
SELECT business, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS trip_count,
       CAST(sum(rideshare_profit) AS DOUBLE) AS profit_sum,
       CAST(sum(driver_total_pay) AS DOUBLE) AS driver_pay_sum,
       CAST(sum(request_to_pickup) AS DOUBLE) / count(request_to_pickup) AS avg_wait
FROM enriched WHERE date IS NOT NULL GROUP BY 1, 2
