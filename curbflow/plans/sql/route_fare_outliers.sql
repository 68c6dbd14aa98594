SELECT msg_offset, pickup_cell, dropoff_cell, count(*) OVER route AS route_rides, fare_amount,
    quantile_disc(fare_amount, 0.5) OVER route AS median_fare, fare_amount > 2 * median_fare::DOUBLE AS is_outlier
FROM located_rides
WHERE pickup_cell IS NOT NULL AND dropoff_cell IS NOT NULL AND isfinite(fare_amount) AND fare_amount > 0
WINDOW route AS (PARTITION BY pickup_cell, dropoff_cell)
QUALIFY route_rides >= 5
