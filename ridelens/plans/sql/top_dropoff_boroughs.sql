WITH enriched AS (__ENRICHED_TRIPS__),
counts AS (SELECT Dropoff_Borough, month, CAST(count(*) AS BIGINT) AS trip_count FROM enriched GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY trip_count DESC, Dropoff_Borough ASC NULLS LAST) AS rn FROM counts)
SELECT Dropoff_Borough, month, trip_count FROM ranked WHERE rn <= 5
ORDER BY month DESC NULLS LAST, trip_count DESC, Dropoff_Borough ASC NULLS LAST
