SELECT medallion FROM raw_rides
