WITH enriched AS (__ENRICHED_TRIPS__)
SELECT Pickup_Borough, time_of_day, CAST(count(*) AS BIGINT) AS trip_count
FROM enriched WHERE time_of_day = 'evening' GROUP BY 1, 2
