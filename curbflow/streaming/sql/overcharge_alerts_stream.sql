WITH usual AS (
    SELECT pickup_cell, dropoff_cell, quantile_disc(fare_amount, 0.5) AS median_fare
    FROM located_rides
    WHERE isfinite(fare_amount) AND fare_amount > 0
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT msg_offset, medallion, pickup_cell, dropoff_cell, fare_amount, median_fare
FROM located_messages JOIN usual USING (pickup_cell, dropoff_cell)
WHERE isfinite(fare_amount) AND fare_amount > 2 * median_fare::DOUBLE
