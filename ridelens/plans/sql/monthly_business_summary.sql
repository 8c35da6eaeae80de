WITH enriched AS (__ENRICHED_TRIPS__)
SELECT business, month, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(rideshare_profit) AS DOUBLE) AS profit_sum,
       CAST(sum(driver_total_pay) AS DOUBLE) AS driver_pay_sum,
       CAST(sum(trip_length) AS DOUBLE) / count(trip_length) AS avg_trip_length,
       CAST(sum(request_to_pickup) AS DOUBLE) / count(request_to_pickup) AS avg_wait
FROM enriched GROUP BY business, month
