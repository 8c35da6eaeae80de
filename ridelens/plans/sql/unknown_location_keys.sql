WITH ends AS (
  SELECT pickup_location AS location_key, 1 AS pu, 0 AS dr FROM trip_records
  UNION ALL
  SELECT dropoff_location, 0, 1 FROM trip_records)
SELECT location_key, CAST(sum(pu) AS BIGINT) AS pickup_trips, CAST(sum(dr) AS BIGINT) AS dropoff_trips
FROM ends
WHERE location_key IS NULL OR location_key NOT IN (SELECT LocationID FROM zone_lookup)
GROUP BY location_key
ORDER BY pickup_trips + dropoff_trips DESC, location_key ASC NULLS LAST
