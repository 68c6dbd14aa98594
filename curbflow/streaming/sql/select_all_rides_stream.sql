SELECT * EXCLUDE (arrived_at, pickup_at, dropoff_at, area) FROM raw_rides
