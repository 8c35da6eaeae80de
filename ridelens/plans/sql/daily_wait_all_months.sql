WITH enriched AS (__ENRICHED_TRIPS__)
SELECT date, CAST(sum(request_to_pickup) AS DOUBLE) / count(request_to_pickup) AS avg_wait,
       CAST(count(*) AS BIGINT) AS trip_count, CAST(count(request_to_pickup) AS BIGINT) AS waits_counted
FROM enriched GROUP BY 1
