WITH enriched AS (__ENRICHED_TRIPS__)
SELECT concat_ws('-', business, CAST(month AS VARCHAR)) AS business, CAST(count(*) AS BIGINT) AS count
FROM enriched GROUP BY enriched.business, month
ORDER BY 1
