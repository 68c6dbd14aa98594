SELECT pickup_cell, dropoff_cell, count(*) AS rides,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_cell) AS origin_share,
    quantile_disc(trip_time_in_secs, 0.5) FILTER (trip_time_in_secs > 0) AS median_secs,
    avg(finite_total) AS avg_total
FROM located_rides
WHERE pickup_cell IS NOT NULL AND dropoff_cell IS NOT NULL
GROUP BY pickup_cell, dropoff_cell
