WITH enriched AS (__ENRICHED_TRIPS__)
SELECT time_of_day, CAST(sum(trip_length) AS DOUBLE) / count(trip_length) AS average_trip_length
FROM enriched GROUP BY 1
