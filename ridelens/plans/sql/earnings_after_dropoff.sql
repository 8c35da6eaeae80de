-- Pay of the trips that a driver begins within two hours of a dropoff, and the wait for the first, per dropoff zone.
WITH followed AS (
  SELECT a.trip_id, a.dropoff_location,
         sum(coalesce(TRY_CAST(b.driver_total_pay AS DECIMAL(28, 8)), 0)) AS later_pay,
         min(epoch_us(b.pickup_time)) - any_value(epoch_us(a.dropoff_time)) AS idle
  FROM driver_trips a JOIN driver_trips b
    ON a.driver_id = b.driver_id AND a.trip_id <> b.trip_id
   AND b.pickup_time >= a.dropoff_time AND b.pickup_time < a.dropoff_time + INTERVAL 2 HOURS
  GROUP BY 1, 2)
SELECT z.LocationID, z.Borough, z.Zone, count(*) AS trip_count, sum(later_pay)::DOUBLE / count(*) AS avg_later_pay, avg(idle) / 1e6 AS avg_idle_seconds
FROM followed JOIN zone_lookup z ON dropoff_location = z.LocationID
GROUP BY 1, 2, 3
