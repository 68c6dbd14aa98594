-- The raw topic as typed rides. `->` keeps the quotes of a string, so only JSON numbers are cast.
SELECT msg_offset, arrived_at,
    doc ->> 'medallion' AS medallion,
    doc ->> 'licenseId' AS licenseid,
    doc ->> 'pickUpTime' AS pickuptime,
    doc ->> 'dropOffTime' AS dropofftime,
    try_cast(regexp_extract((doc -> 'trip_time_in_secs')::VARCHAR, '^-?\d+$') AS BIGINT) AS trip_time_in_secs,
    try_cast((doc -> 'trip_distance')::VARCHAR AS FLOAT) AS trip_distance,
    try_cast((doc -> 'pickUpLon')::VARCHAR AS FLOAT) AS pickuplon,
    try_cast((doc -> 'pickUpLat')::VARCHAR AS FLOAT) AS pickuplat,
    try_cast((doc -> 'dropOffLon')::VARCHAR AS FLOAT) AS dropofflon,
    try_cast((doc -> 'dropOffLat')::VARCHAR AS FLOAT) AS dropofflat,
    doc ->> 'payment_type' AS payment_type,
    try_cast((doc -> 'fare_amount')::VARCHAR AS FLOAT) AS fare_amount,
    try_cast((doc -> 'surcharge')::VARCHAR AS FLOAT) AS surcharge,
    try_cast((doc -> 'mta_tax')::VARCHAR AS FLOAT) AS mta_tax,
    try_cast((doc -> 'tip_amount')::VARCHAR AS FLOAT) AS tip_amount,
    try_cast((doc -> 'tolls_amount')::VARCHAR AS FLOAT) AS tolls_amount,
    try_cast((doc -> 'total')::VARCHAR AS FLOAT) AS total,
    CASE WHEN regexp_full_match(pickuptime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(pickuptime, '%Y-%m-%d %H:%M:%S') END AS pickup_at,
    CASE WHEN regexp_full_match(dropofftime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(dropofftime, '%Y-%m-%d %H:%M:%S') END AS dropoff_at,
    try_cast(
        floor((74.05 - abs(dropofflon::DOUBLE)) / 0.0014) + 250 * floor((41 - dropofflat::DOUBLE) / 0.00125) AS INT
    ) AS area
FROM raw_objects
