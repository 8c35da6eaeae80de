WITH firsts AS (
  SELECT * FROM trip_feed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
routes AS (
  SELECT p.Zone || ' to ' || d.Zone AS Route,
         CAST(count(*) FILTER (WHERE business = 'Uber') AS BIGINT) AS uber_count,
         CAST(count(*) FILTER (WHERE business = 'Lyft') AS BIGINT) AS lyft_count
  FROM firsts f
  JOIN zone_lookup p ON f.pickup_location = p.LocationID
  JOIN zone_lookup d ON f.dropoff_location = d.LocationID
  GROUP BY 1)
SELECT Route, uber_count, lyft_count, uber_count + lyft_count AS total_count FROM routes
ORDER BY total_count DESC, Route ASC NULLS LAST
LIMIT 10
