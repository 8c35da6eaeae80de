WITH enriched AS (__ENRICHED_TRIPS__)
SELECT concat_ws('-', business, CAST(month AS VARCHAR)) AS business,
       CAST(sum(rideshare_profit) AS DOUBLE) AS profit_sum
FROM enriched GROUP BY enriched.business, month
ORDER BY 1
