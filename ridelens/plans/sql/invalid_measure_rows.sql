WITH checked AS (
  SELECT *, list_filter([
    CASE WHEN date IS NOT NULL AND date <> '' AND (NOT regexp_full_match(trim(date), '-?[0-9]+(\.[0-9]+)?')
              OR TRY_CAST(floor(TRY_CAST(regexp_extract(trim(date), '^-?[0-9]+') AS BIGINT) / 86400) AS INTEGER) IS NULL)
         THEN 'date' END,
    CASE WHEN trip_length IS NOT NULL AND trip_length <> '' AND (NOT regexp_full_match(trim(trip_length), '-?[0-9]+(\.[0-9]+)?')
              OR TRY_CAST(trim(trip_length) AS DECIMAL(18,4)) IS NULL) THEN 'trip_length' END,
    CASE WHEN request_to_pickup IS NOT NULL AND request_to_pickup <> '' AND (NOT regexp_full_match(trim(request_to_pickup), '-?[0-9]+(\.[0-9]+)?')
              OR TRY_CAST(trim(request_to_pickup) AS DECIMAL(18,4)) IS NULL) THEN 'request_to_pickup' END,
    CASE WHEN passenger_fare IS NOT NULL AND passenger_fare <> '' AND (NOT regexp_full_match(trim(passenger_fare), '-?[0-9]+(\.[0-9]+)?')
              OR TRY_CAST(trim(passenger_fare) AS DECIMAL(18,4)) IS NULL) THEN 'passenger_fare' END,
    CASE WHEN driver_total_pay IS NOT NULL AND driver_total_pay <> '' AND (NOT regexp_full_match(trim(driver_total_pay), '-?[0-9]+(\.[0-9]+)?')
              OR TRY_CAST(trim(driver_total_pay) AS DECIMAL(18,4)) IS NULL) THEN 'driver_total_pay' END,
    CASE WHEN rideshare_profit IS NOT NULL AND rideshare_profit <> '' AND (NOT regexp_full_match(trim(rideshare_profit), '-?[0-9]+(\.[0-9]+)?')
              OR TRY_CAST(trim(rideshare_profit) AS DECIMAL(18,4)) IS NULL) THEN 'rideshare_profit' END
  ], lambda x: x IS NOT NULL) AS bad_fields
  FROM trip_records)
SELECT * FROM checked WHERE len(bad_fields) > 0
