WITH enriched AS (__ENRICHED_TRIPS__)
SELECT Pickup_Borough, time_of_day, CAST(count(*) AS BIGINT) AS trip_count
FROM enriched GROUP BY 1, 2 HAVING count(*) <= 1000
