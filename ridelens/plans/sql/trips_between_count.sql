WITH enriched AS (__ENRICHED_TRIPS__)
SELECT CAST(count(*) AS BIGINT) AS trip_count FROM enriched
WHERE Pickup_Borough = 'Brooklyn' AND Dropoff_Borough = 'Staten Island'
