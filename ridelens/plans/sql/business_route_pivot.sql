WITH enriched AS (__ENRICHED_TRIPS__)
SELECT Pickup_Borough, Dropoff_Borough,
       CAST(count(*) FILTER (WHERE business = 'Uber') AS BIGINT) AS uber_count,
       CAST(count(*) FILTER (WHERE business = 'Lyft') AS BIGINT) AS lyft_count,
       CAST(count(*) FILTER (WHERE business IS NULL OR business NOT IN ('Uber', 'Lyft')) AS BIGINT) AS other_count,
       CAST(count(*) AS BIGINT) AS total_count
FROM enriched GROUP BY 1, 2
