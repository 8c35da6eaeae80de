-- Enriched trips: both zone lookups, typed measures, the UTC trip date and its month.
SELECT *, CAST(month(date) AS INTEGER) AS month
FROM (
  SELECT
    t.business, t.pickup_location, t.dropoff_location,
    CASE WHEN regexp_full_match(trim(t.trip_length), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(t.trip_length) AS DECIMAL(18,4)) END AS trip_length,
    CASE WHEN regexp_full_match(trim(t.request_to_pickup), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(t.request_to_pickup) AS DECIMAL(18,4)) END AS request_to_pickup,
    t.total_ride_time, t.on_scene_to_pickup, t.on_scene_to_dropoff, t.time_of_day,
    CASE WHEN regexp_full_match(trim(t.date), '-?[0-9]+(\.[0-9]+)?')
         THEN DATE '1970-01-01' + TRY_CAST(floor(TRY_CAST(regexp_extract(trim(t.date), '^-?[0-9]+') AS BIGINT) / 86400) AS INTEGER)
    END AS date,
    t.hour_of_day, t.passenger_fare,
    CASE WHEN regexp_full_match(trim(t.driver_total_pay), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(t.driver_total_pay) AS DECIMAL(18,4)) END AS driver_total_pay,
    CASE WHEN regexp_full_match(trim(t.rideshare_profit), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(t.rideshare_profit) AS DECIMAL(18,4)) END AS rideshare_profit,
    t.received_at, t.source_file,
    p.Borough AS Pickup_Borough, p.Zone AS Pickup_Zone, p.service_zone AS Pickup_service_zone,
    d.Borough AS Dropoff_Borough, d.Zone AS Dropoff_Zone, d.service_zone AS Dropoff_service_zone
  FROM trip_records t
  JOIN zone_lookup p ON t.pickup_location = p.LocationID
  JOIN zone_lookup d ON t.dropoff_location = d.LocationID
) typed
