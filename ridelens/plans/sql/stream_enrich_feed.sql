WITH firsts AS (
  SELECT * FROM trip_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
SELECT f.*, p.Borough AS Pickup_Borough, p.Zone AS Pickup_Zone, p.service_zone AS Pickup_service_zone,
       d.Borough AS Dropoff_Borough, d.Zone AS Dropoff_Zone, d.service_zone AS Dropoff_service_zone
FROM firsts f
JOIN zone_lookup p ON f.pickup_location = p.LocationID
JOIN zone_lookup d ON f.dropoff_location = d.LocationID
