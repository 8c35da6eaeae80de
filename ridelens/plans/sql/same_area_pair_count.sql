SELECT CAST(count(*) AS BIGINT) AS pair_count FROM (
  SELECT DISTINCT t.pickup_location, t.dropoff_location
  FROM trip_records t
  JOIN zone_lookup s ON t.pickup_location = s.LocationID
  JOIN zone_lookup d ON t.dropoff_location = d.LocationID
  WHERE s.Borough = d.Borough AND s.service_zone = d.service_zone)
