WITH enriched AS (__ENRICHED_TRIPS__),
routes AS (
  SELECT Pickup_Zone || ' to ' || Dropoff_Zone AS Route,
         CAST(count(*) FILTER (WHERE business = 'Uber') AS BIGINT) AS uber_count,
         CAST(count(*) FILTER (WHERE business = 'Lyft') AS BIGINT) AS lyft_count
  FROM enriched GROUP BY 1)
SELECT Route, uber_count, lyft_count, uber_count + lyft_count AS total_count FROM routes
ORDER BY total_count DESC, Route ASC NULLS LAST
LIMIT 10
