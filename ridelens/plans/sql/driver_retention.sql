-- Drivers of each starting month who are active in each month since.
WITH months AS (
  SELECT DISTINCT driver_id, CAST(date_trunc('month', pickup_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM driver_trips WHERE driver_id IS NOT NULL AND pickup_time IS NOT NULL),
begun AS (SELECT driver_id, min(month) AS cohort_month FROM months GROUP BY 1),
cohorts AS (SELECT cohort_month, count(*) AS drivers FROM begun GROUP BY 1),
calendar AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM months), (SELECT max(month) FROM months), INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT c.cohort_month, k.month, c.drivers,
       (SELECT count(*) FROM begun b JOIN months m USING (driver_id) WHERE b.cohort_month = c.cohort_month AND m.month = k.month) AS active_drivers,
       (SELECT count(*) FROM begun b JOIN months m USING (driver_id) WHERE b.cohort_month = c.cohort_month AND m.month = k.month) / CAST(c.drivers AS DOUBLE) AS retention_rate
FROM cohorts c JOIN calendar k ON k.month >= c.cohort_month
