SELECT pickup_location AS src, dropoff_location AS dst FROM trip_records
