SELECT medallion, count(total) AS count_total FROM raw_rides GROUP BY medallion
