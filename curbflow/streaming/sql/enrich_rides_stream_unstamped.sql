SELECT medallion, area FROM raw_rides
