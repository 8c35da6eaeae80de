WITH enriched AS (__ENRICHED_TRIPS__),
routes AS (
  SELECT month, Pickup_Zone || ' to ' || Dropoff_Zone AS Route,
         CAST(count(*) FILTER (WHERE business = 'Uber') AS BIGINT) AS uber_count,
         CAST(count(*) FILTER (WHERE business = 'Lyft') AS BIGINT) AS lyft_count
  FROM enriched GROUP BY 1, 2),
ranked AS (
  SELECT *, uber_count + lyft_count AS total_count,
         row_number() OVER (PARTITION BY month ORDER BY uber_count + lyft_count DESC, Route ASC NULLS LAST) AS rn
  FROM routes)
SELECT month, Route, uber_count, lyft_count, total_count FROM ranked WHERE rn <= 10
