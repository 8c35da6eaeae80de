WITH matched AS (
  SELECT pickup_location AS src, dropoff_location AS dst FROM trip_records
  WHERE pickup_location IN (SELECT LocationID FROM zone_lookup)
    AND dropoff_location IN (SELECT LocationID FROM zone_lookup)),
outs AS (SELECT src AS id, count(*) AS n, count(DISTINCT dst) AS z FROM matched GROUP BY 1),
ins AS (SELECT dst AS id, count(*) AS n, count(DISTINCT src) AS z FROM matched GROUP BY 1)
SELECT v.LocationID AS id,
       CAST(coalesce(o.n, 0) AS BIGINT) AS out_trips, CAST(coalesce(i.n, 0) AS BIGINT) AS in_trips,
       CAST(coalesce(o.z, 0) AS BIGINT) AS out_zones, CAST(coalesce(i.z, 0) AS BIGINT) AS in_zones
FROM zone_lookup v LEFT JOIN outs o ON v.LocationID = o.id LEFT JOIN ins i ON v.LocationID = i.id
