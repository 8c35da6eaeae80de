SELECT DISTINCT s.LocationID AS src_id, d.LocationID AS dst_id, s.Borough, s.service_zone
FROM trip_records t
JOIN zone_lookup s ON t.pickup_location = s.LocationID
JOIN zone_lookup d ON t.dropoff_location = d.LocationID
WHERE s.Borough = d.Borough AND s.service_zone = d.service_zone
