WITH enriched AS (__ENRICHED_TRIPS__),
routes AS (
  SELECT business, concat_ws(' to ', Pickup_Borough, Dropoff_Borough) AS Route,
         CAST(sum(driver_total_pay) AS DOUBLE) AS total_profit
  FROM enriched GROUP BY business, Pickup_Borough, Dropoff_Borough),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business ORDER BY total_profit DESC NULLS LAST, Route ASC) AS rn FROM routes)
SELECT business, Route, total_profit FROM ranked WHERE rn <= 30
