WITH enriched AS (__ENRICHED_TRIPS__)
SELECT Pickup_Borough, Dropoff_Borough, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE rideshare_profit < 0) AS BIGINT) AS loss_trips,
       coalesce(CAST(sum(rideshare_profit) FILTER (WHERE rideshare_profit < 0) AS DOUBLE), 0.0) AS loss_sum,
       CAST(count(*) FILTER (WHERE rideshare_profit < 0) AS DOUBLE) / count(*) AS loss_share
FROM enriched GROUP BY 1, 2
