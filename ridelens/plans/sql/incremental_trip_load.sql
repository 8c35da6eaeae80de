-- Typed trip table: the rows whose date and money/distance texts are all readable, NULL or empty.
WITH typed AS (
  SELECT business, pickup_location, dropoff_location,
    CASE WHEN regexp_full_match(trim(trip_length), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(trip_length) AS DECIMAL(18,4)) END AS t_trip_length,
    CASE WHEN regexp_full_match(trim(request_to_pickup), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(request_to_pickup) AS DECIMAL(18,4)) END AS t_request_to_pickup,
    total_ride_time, on_scene_to_pickup, on_scene_to_dropoff, time_of_day,
    CASE WHEN regexp_full_match(trim(date), '-?[0-9]+(\.[0-9]+)?')
         THEN DATE '1970-01-01' + TRY_CAST(floor(TRY_CAST(regexp_extract(trim(date), '^-?[0-9]+') AS BIGINT) / 86400) AS INTEGER) END AS t_date,
    hour_of_day,
    CASE WHEN regexp_full_match(trim(passenger_fare), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(passenger_fare) AS DECIMAL(18,4)) END AS t_passenger_fare,
    CASE WHEN regexp_full_match(trim(driver_total_pay), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(driver_total_pay) AS DECIMAL(18,4)) END AS t_driver_total_pay,
    CASE WHEN regexp_full_match(trim(rideshare_profit), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(rideshare_profit) AS DECIMAL(18,4)) END AS t_rideshare_profit,
    received_at, source_file,
    date, trip_length, request_to_pickup, passenger_fare, driver_total_pay, rideshare_profit
  FROM trip_records)
SELECT business, pickup_location, dropoff_location, t_trip_length AS trip_length,
       t_request_to_pickup AS request_to_pickup, total_ride_time, on_scene_to_pickup, on_scene_to_dropoff,
       time_of_day, t_date AS date, hour_of_day, t_passenger_fare AS passenger_fare,
       t_driver_total_pay AS driver_total_pay, t_rideshare_profit AS rideshare_profit, received_at, source_file
FROM typed
WHERE (date IS NULL OR date = '' OR t_date IS NOT NULL)
  AND (trip_length IS NULL OR trip_length = '' OR t_trip_length IS NOT NULL)
  AND (request_to_pickup IS NULL OR request_to_pickup = '' OR t_request_to_pickup IS NOT NULL)
  AND (passenger_fare IS NULL OR passenger_fare = '' OR t_passenger_fare IS NOT NULL)
  AND (driver_total_pay IS NULL OR driver_total_pay = '' OR t_driver_total_pay IS NOT NULL)
  AND (rideshare_profit IS NULL OR rideshare_profit = '' OR t_rideshare_profit IS NOT NULL)
