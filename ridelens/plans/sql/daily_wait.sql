WITH enriched AS (__ENRICHED_TRIPS__)
SELECT date, CAST(sum(request_to_pickup) AS DOUBLE) / count(request_to_pickup) AS request_to_pickup
FROM enriched WHERE month = 1 GROUP BY 1
ORDER BY request_to_pickup DESC NULLS LAST, date ASC
