WITH enriched AS (__ENRICHED_TRIPS__)
SELECT concat_ws(' to ', Pickup_Borough, Dropoff_Borough) AS Route,
       CAST(sum(driver_total_pay) AS DOUBLE) AS total_profit
FROM enriched GROUP BY Pickup_Borough, Dropoff_Borough
ORDER BY total_profit DESC NULLS LAST, Route ASC
LIMIT 30
