WITH enriched AS (__ENRICHED_TRIPS__)
SELECT business, CAST(count(*) AS BIGINT) AS n,
       regr_slope(CAST(driver_total_pay AS DOUBLE), CAST(trip_length AS DOUBLE)) AS slope,
       regr_intercept(CAST(driver_total_pay AS DOUBLE), CAST(trip_length AS DOUBLE)) AS intercept,
       regr_r2(CAST(driver_total_pay AS DOUBLE), CAST(trip_length AS DOUBLE)) AS r2
FROM enriched WHERE driver_total_pay IS NOT NULL AND trip_length IS NOT NULL
GROUP BY business
