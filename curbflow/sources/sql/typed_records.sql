-- The all-text records with their numbers read, and how many of these could not be.
SELECT medallion, licenseid, pickuptime, dropofftime, secs AS trip_time_in_secs, n[1] AS trip_distance,
    n[2] AS pickuplon, n[3] AS pickuplat, n[4] AS dropofflon, n[5] AS dropofflat, payment_type,
    n[6] AS fare_amount, n[7] AS surcharge, n[8] AS mta_tax, n[9] AS tip_amount, n[10] AS tolls_amount, n[11] AS total,
    (given - list_count(n) - (secs IS NOT NULL)::INT)::INT AS failed_fields
FROM (
    SELECT medallion, licenseid, pickuptime, dropofftime, payment_type,
        [trip_distance, pickuplon, pickuplat, dropofflon, dropofflat,
         fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total] AS texts,
        list_count(texts) + (trip_time_in_secs IS NOT NULL)::INT AS given,
        try_cast(regexp_extract(trip_time_in_secs, '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*$', 1) AS BIGINT) AS secs,
        list_transform(
            list_transform(texts, lambda t: try_cast(
                regexp_extract(t, '^[\x00-\x20]*([+-]?\d+(\.\d+)?([eE][+-]?\d+)?)[\x00-\x20]*$', 1) AS FLOAT
            )),
            lambda x: CASE WHEN isfinite(x) THEN x END
        ) AS n
    FROM string_records
)
