WITH dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(date), '-?[0-9]+(\.[0-9]+)?')
         THEN DATE '1970-01-01' + TRY_CAST(floor(TRY_CAST(regexp_extract(trim(date), '^-?[0-9]+') AS BIGINT) / 86400) AS INTEGER)
    END AS trip_date
  FROM trip_records)
SELECT * EXCLUDE (delay_micros) FROM (
  SELECT *, CAST(floor(delay_micros / 86400000000) AS INTEGER) AS delay_days
  FROM (SELECT *, epoch_us(received_at) - CAST(date_diff('day', DATE '1970-01-01', trip_date) AS BIGINT) * 86400000000 AS delay_micros
        FROM dated WHERE trip_date IS NOT NULL))
WHERE delay_micros > 7 * 86400000000
