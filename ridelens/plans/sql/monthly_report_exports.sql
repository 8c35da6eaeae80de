WITH enriched AS (__ENRICHED_TRIPS__)
SELECT 'trip_counts' AS export, concat_ws('-', business, CAST(month AS VARCHAR)) AS business, CAST(count(*) AS DOUBLE) AS value
FROM enriched GROUP BY enriched.business, month
UNION ALL
SELECT 'profits', concat_ws('-', business, CAST(month AS VARCHAR)), CAST(sum(rideshare_profit) AS DOUBLE)
FROM enriched GROUP BY enriched.business, month
UNION ALL
SELECT 'driver_pay', concat_ws('-', business, CAST(month AS VARCHAR)), CAST(sum(driver_total_pay) AS DOUBLE)
FROM enriched GROUP BY enriched.business, month
