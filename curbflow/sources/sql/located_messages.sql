-- The raw topic's rides with their cells, null outside the box.
SELECT *,
    CASE WHEN pickuplon::DOUBLE BETWEEN -74.05 AND -73.7 AND pickuplat::DOUBLE BETWEEN 40.5 AND 41
        THEN (floor((74.05 - abs(pickuplon::DOUBLE)) / 0.0014) + 250 * floor((41 - pickuplat::DOUBLE) / 0.00125))::INT
    END AS pickup_cell,
    CASE WHEN dropofflon::DOUBLE BETWEEN -74.05 AND -73.7 AND dropofflat::DOUBLE BETWEEN 40.5 AND 41
        THEN area END AS dropoff_cell
FROM raw_rides
