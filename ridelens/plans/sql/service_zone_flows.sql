WITH enriched AS (__ENRICHED_TRIPS__)
SELECT Pickup_service_zone, Dropoff_service_zone, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(driver_total_pay) AS DOUBLE) AS pay_sum
FROM enriched GROUP BY 1, 2
