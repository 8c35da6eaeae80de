WITH enriched AS (__ENRICHED_TRIPS__),
ends AS (
  SELECT pickup_location AS location_id, Pickup_Zone AS zone_name, Pickup_Borough AS borough, month, 1 AS o, 0 AS i FROM enriched
  UNION ALL
  SELECT dropoff_location, Dropoff_Zone, Dropoff_Borough, month, 0, 1 FROM enriched)
SELECT location_id, zone_name, borough, month, CAST(sum(o) AS BIGINT) AS trips_out, CAST(sum(i) AS BIGINT) AS trips_in,
       CAST(sum(i) - sum(o) AS BIGINT) AS net_inflow
FROM ends GROUP BY 1, 2, 3, 4
