-- Each distinct CSV line with its fields, its valid times and a verdict.
SELECT file_name, line_no,
    nullif(f[1], '') AS medallion, nullif(f[2], '') AS licenseid,
    nullif(f[3], '') AS pickuptime, nullif(f[4], '') AS dropofftime,
    try_cast(f[5] AS INT)::BIGINT AS trip_time_in_secs, try_cast(f[6] AS FLOAT) AS trip_distance,
    try_cast(f[7] AS FLOAT) AS pickuplon, try_cast(f[8] AS FLOAT) AS pickuplat,
    try_cast(f[9] AS FLOAT) AS dropofflon, try_cast(f[10] AS FLOAT) AS dropofflat,
    nullif(f[11], '') AS payment_type, try_cast(f[12] AS FLOAT) AS fare_amount,
    try_cast(f[13] AS FLOAT) AS surcharge, try_cast(f[14] AS FLOAT) AS mta_tax,
    try_cast(f[15] AS FLOAT) AS tip_amount, try_cast(f[16] AS FLOAT) AS tolls_amount,
    try_cast(f[17] AS FLOAT) AS total,
    CASE WHEN regexp_full_match(f[3], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS pickup_at,
    CASE WHEN regexp_full_match(f[4], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS dropoff_at,
    CASE
        WHEN line_text IS NULL OR NOT regexp_matches(line_text, '[^\x00-\x20]') THEN 'blank'
        WHEN len(f) != 17 THEN 'field_count'
        WHEN f[5] != '' AND (NOT regexp_full_match(f[5], '[+-]?\d+') OR trip_time_in_secs IS NULL) THEN 'bad_number'
        WHEN len(list_filter(f[6:10] || f[12:17], lambda n: n != '' AND NOT (
            regexp_full_match(n, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AND isfinite(try_cast(n AS FLOAT)) IS TRUE
        ))) > 0 THEN 'bad_number'
        WHEN pickup_at IS NULL OR dropoff_at IS NULL THEN 'bad_time'
        ELSE 'ok'
    END AS verdict
FROM (SELECT DISTINCT *, string_split(line_text, ',') AS f FROM ride_csv_lines)
