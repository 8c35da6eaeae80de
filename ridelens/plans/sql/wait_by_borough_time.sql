WITH enriched AS (__ENRICHED_TRIPS__)
SELECT Pickup_Borough, time_of_day,
       CAST(sum(request_to_pickup) AS DOUBLE) / count(request_to_pickup) AS avg_wait,
       CAST(count(*) AS BIGINT) AS trip_count
FROM enriched GROUP BY 1, 2
