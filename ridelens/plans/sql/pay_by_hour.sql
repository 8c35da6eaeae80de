WITH enriched AS (__ENRICHED_TRIPS__),
hours AS (
  SELECT *, CASE WHEN regexp_full_match(trim(hour_of_day), '[0-9]+')
                  AND TRY_CAST(trim(hour_of_day) AS INTEGER) BETWEEN 0 AND 23
                 THEN TRY_CAST(trim(hour_of_day) AS INTEGER) END AS hour
  FROM enriched)
SELECT hour, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(driver_total_pay) AS DOUBLE) / count(driver_total_pay) AS avg_pay,
       CAST(sum(request_to_pickup) AS DOUBLE) / count(request_to_pickup) AS avg_wait
FROM hours GROUP BY 1
