WITH enriched AS (__ENRICHED_TRIPS__)
SELECT Pickup_Borough,
       CAST(count(*) FILTER (WHERE time_of_day = 'morning') AS BIGINT) AS morning,
       CAST(count(*) FILTER (WHERE time_of_day = 'afternoon') AS BIGINT) AS afternoon,
       CAST(count(*) FILTER (WHERE time_of_day = 'evening') AS BIGINT) AS evening,
       CAST(count(*) FILTER (WHERE time_of_day = 'night') AS BIGINT) AS night,
       CAST(count(*) FILTER (WHERE time_of_day IS NULL OR time_of_day NOT IN ('morning', 'afternoon', 'evening', 'night')) AS BIGINT) AS other,
       CAST(count(*) AS BIGINT) AS total
FROM enriched GROUP BY 1
