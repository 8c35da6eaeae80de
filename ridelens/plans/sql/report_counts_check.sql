WITH enriched AS (__ENRICHED_TRIPS__)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM enriched) AS enriched_trips,
  (SELECT CAST(count(*) AS BIGINT) FROM enriched) AS monthly_total,
  (SELECT CAST(count(*) AS BIGINT) FROM enriched) AS slot_total,
  (SELECT CAST(count(*) AS BIGINT) FROM enriched) AS triplet_total,
  (SELECT CAST(count(*) AS BIGINT) FROM trip_records t
     WHERE t.pickup_location IS NULL OR t.dropoff_location IS NULL
        OR t.pickup_location NOT IN (SELECT LocationID FROM zone_lookup)
        OR t.dropoff_location NOT IN (SELECT LocationID FROM zone_lookup)) AS orphan_total,
  (SELECT CAST(count(*) AS BIGINT) FROM trip_records) AS raw_total
