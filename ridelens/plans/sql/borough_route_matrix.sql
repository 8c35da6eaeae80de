WITH enriched AS (__ENRICHED_TRIPS__)
SELECT Pickup_Borough,
       CAST(count(*) FILTER (WHERE Dropoff_Borough = 'Manhattan') AS BIGINT) AS to_manhattan,
       CAST(count(*) FILTER (WHERE Dropoff_Borough = 'Queens') AS BIGINT) AS to_queens,
       CAST(count(*) FILTER (WHERE Dropoff_Borough = 'Brooklyn') AS BIGINT) AS to_brooklyn,
       CAST(count(*) FILTER (WHERE Dropoff_Borough = 'Bronx') AS BIGINT) AS to_bronx,
       CAST(count(*) FILTER (WHERE Dropoff_Borough = 'Staten Island') AS BIGINT) AS to_staten_island,
       CAST(count(*) FILTER (WHERE Dropoff_Borough = 'EWR') AS BIGINT) AS to_ewr,
       CAST(count(*) FILTER (WHERE Dropoff_Borough = 'Unknown') AS BIGINT) AS to_unknown,
       CAST(count(*) FILTER (WHERE Dropoff_Borough IS NULL OR Dropoff_Borough NOT IN
            ('Manhattan', 'Queens', 'Brooklyn', 'Bronx', 'Staten Island', 'EWR', 'Unknown')) AS BIGINT) AS to_other,
       CAST(count(*) AS BIGINT) AS total
FROM enriched GROUP BY 1
