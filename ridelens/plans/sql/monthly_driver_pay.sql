WITH enriched AS (__ENRICHED_TRIPS__)
SELECT concat_ws('-', business, CAST(month AS VARCHAR)) AS business,
       CAST(sum(driver_total_pay) AS DOUBLE) AS driver_pay_sum
FROM enriched GROUP BY enriched.business, month
ORDER BY 1
