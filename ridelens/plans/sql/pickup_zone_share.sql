WITH enriched AS (__ENRICHED_TRIPS__),
counts AS (SELECT pickup_location AS location_id, Pickup_Zone, Pickup_Borough, CAST(count(*) AS BIGINT) AS trip_count
           FROM enriched GROUP BY 1, 2, 3)
SELECT *, CAST(trip_count AS DOUBLE) / sum(trip_count) OVER () AS share FROM counts
ORDER BY trip_count DESC, location_id ASC
