WITH enriched AS (__ENRICHED_TRIPS__)
SELECT time_of_day, CAST(sum(driver_total_pay) AS DOUBLE) / count(driver_total_pay) AS average_driver_total_pay
FROM enriched GROUP BY 1
