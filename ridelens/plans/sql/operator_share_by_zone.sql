WITH enriched AS (__ENRICHED_TRIPS__),
counts AS (
  SELECT pickup_location, CAST(date_trunc('month', date) AS DATE) AS month_start, business, CAST(count(*) AS BIGINT) AS trip_count
  FROM enriched WHERE date IS NOT NULL GROUP BY 1, 2, 3),
shares AS (
  SELECT *, CAST(trip_count AS DOUBLE) / sum(trip_count) OVER (PARTITION BY pickup_location, month_start) AS share
  FROM counts)
SELECT s.pickup_location AS location_id, s.month_start, s.business, s.trip_count, s.share,
       p.share AS previous_share, s.share - p.share AS share_change
FROM shares s LEFT JOIN shares p
  ON p.pickup_location = s.pickup_location AND p.month_start = s.month_start - INTERVAL 1 MONTH AND p.business IS NOT DISTINCT FROM s.business
