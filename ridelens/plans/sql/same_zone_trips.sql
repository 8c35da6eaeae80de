WITH enriched AS (__ENRICHED_TRIPS__)
SELECT Pickup_Borough, business, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(trip_length) AS DOUBLE) / count(trip_length) AS avg_trip_length
FROM enriched WHERE pickup_location = dropoff_location GROUP BY 1, 2
