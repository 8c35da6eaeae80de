WITH enriched AS (__ENRICHED_TRIPS__),
means AS (
  SELECT time_of_day,
         CAST(sum(driver_total_pay) AS DOUBLE) / count(driver_total_pay) AS pay,
         CAST(sum(trip_length) AS DOUBLE) / count(trip_length) AS len
  FROM enriched WHERE time_of_day IS NOT NULL GROUP BY 1)
SELECT time_of_day, CASE WHEN len <> 0 THEN pay / len END AS average_earning_per_mile FROM means
