WITH enriched AS (__ENRICHED_TRIPS__),
counts AS (SELECT dropoff_location AS location_id, Dropoff_Zone AS zone_name, Dropoff_Borough AS borough, month,
                  CAST(count(*) AS BIGINT) AS trip_count
           FROM enriched GROUP BY 1, 2, 3, 4),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY trip_count DESC, location_id ASC) AS rn FROM counts)
SELECT location_id, zone_name, borough, month, trip_count FROM ranked WHERE rn <= 5
ORDER BY month ASC NULLS LAST, trip_count DESC, location_id ASC
