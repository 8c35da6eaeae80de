SELECT t.*,
       CASE WHEN p.LocationID IS NULL AND d.LocationID IS NULL THEN 'both'
            WHEN p.LocationID IS NULL THEN 'pickup' ELSE 'dropoff' END AS missing_end
FROM trip_records t
LEFT JOIN zone_lookup p ON t.pickup_location = p.LocationID
LEFT JOIN zone_lookup d ON t.dropoff_location = d.LocationID
WHERE p.LocationID IS NULL OR d.LocationID IS NULL
