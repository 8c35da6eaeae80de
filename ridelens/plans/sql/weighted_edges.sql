WITH matched AS (
  SELECT pickup_location AS src, dropoff_location AS dst FROM trip_records
  WHERE pickup_location IN (SELECT LocationID FROM zone_lookup)
    AND dropoff_location IN (SELECT LocationID FROM zone_lookup))
SELECT src, dst, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY src) AS out_share
FROM matched GROUP BY src, dst
