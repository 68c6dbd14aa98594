SELECT msg_offset, arrived_at::DATE AS arrival_date, medallion, TIMESTAMP '2024-03-12 06:00:00.123' AS stamped_at,
    try_cast(
        if(isnan(dropofflon), 0, floor((74.05 - abs(dropofflon::DOUBLE)) / 0.0014))
        + 250 * if(isnan(dropofflat), 0, floor((41 - dropofflat::DOUBLE) / 0.00125)) AS INT
    ) AS area
FROM taxi_rides
