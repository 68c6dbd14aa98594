-- Every ride with its times, null unless valid, and its cells, null outside the box.
SELECT *,
    CASE WHEN regexp_full_match(pickuptime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND pickuptime >= '0001'
        THEN try_strptime(pickuptime, '%Y-%m-%d %H:%M:%S') END AS pickup_at,
    CASE WHEN regexp_full_match(dropofftime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND dropofftime >= '0001'
        THEN try_strptime(dropofftime, '%Y-%m-%d %H:%M:%S') END AS dropoff_at,
    epoch(pickup_at)::BIGINT AS pickup_s,
    epoch(dropoff_at)::BIGINT AS dropoff_s,
    CASE WHEN pickuplon::DOUBLE BETWEEN -74.05 AND -73.7 AND pickuplat::DOUBLE BETWEEN 40.5 AND 41
        THEN (floor((74.05 - abs(pickuplon::DOUBLE)) / 0.0014) + 250 * floor((41 - pickuplat::DOUBLE) / 0.00125))::INT
    END AS pickup_cell,
    CASE WHEN dropofflon::DOUBLE BETWEEN -74.05 AND -73.7 AND dropofflat::DOUBLE BETWEEN 40.5 AND 41
        THEN (floor((74.05 - abs(dropofflon::DOUBLE)) / 0.0014) + 250 * floor((41 - dropofflat::DOUBLE) / 0.00125))::INT
    END AS dropoff_cell,
    CASE WHEN isfinite(total) THEN total::DOUBLE END AS finite_total
FROM taxi_rides
