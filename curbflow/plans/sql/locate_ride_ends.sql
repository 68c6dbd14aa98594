WITH ends AS (
    SELECT msg_offset, 'pickup' AS ride_end, pickuplon::DOUBLE AS lon, pickuplat::DOUBLE AS lat FROM taxi_rides
    UNION ALL
    SELECT msg_offset, 'dropoff', dropofflon::DOUBLE, dropofflat::DOUBLE FROM taxi_rides
)
SELECT msg_offset, ride_end,
    NOT isnan(lon) AND NOT isnan(lat) AND lon BETWEEN -74.05 AND -73.7 AND lat BETWEEN 40.5 AND 41 AS in_box,
    try_cast(
        if(isnan(lon), 0, floor((74.05 - abs(lon)) / 0.0014)) + 250 * if(isnan(lat), 0, floor((41 - lat) / 0.00125))
        AS INT
    ) AS cell,
    (-(74.05e0 - 0.0014e0 * (cell % 250) - 0.0007e0))::FLOAT AS centre_lon,
    (41 - 0.00125e0 * trunc(cell / 250) - 0.000625e0)::FLOAT AS centre_lat
FROM ends
