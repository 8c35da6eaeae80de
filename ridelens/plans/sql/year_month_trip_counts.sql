WITH enriched AS (__ENRICHED_TRIPS__)
SELECT business, CAST(year(date) AS INTEGER) AS trip_year, month, CAST(count(*) AS BIGINT) AS trip_count
FROM enriched GROUP BY business, year(date), month
ORDER BY business NULLS LAST, trip_year NULLS LAST, month NULLS LAST
