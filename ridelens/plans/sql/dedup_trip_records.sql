SELECT DISTINCT * FROM trip_records
