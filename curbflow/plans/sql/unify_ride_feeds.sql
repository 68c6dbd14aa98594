WITH records AS (
    SELECT medallion, licenseid, epoch_ms(pickup_at) AS pickup_ms, 1 AS preference FROM raw_rides
    UNION ALL
    SELECT medallion, licenseid, epoch_ms(pickup_at), 2 FROM judged_lines WHERE verdict IN ('ok', 'bad_time')
    UNION ALL
    SELECT medallion, licenseid, epoch_ms(try_strptime(pickuptime, '%Y-%m-%d %H:%M:%S')), 3
    FROM string_records
    WHERE regexp_full_match(pickuptime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    UNION ALL
    SELECT medallion, licenseid, pickuptime, 4 FROM compact_rides
)
SELECT medallion, licenseid, pickup_ms, ['json', 'csv', 'strings', 'compact'][min(preference)] AS feed,
    count(DISTINCT preference)::INT AS feeds, count(*) AS records
FROM records
WHERE medallion != '' AND licenseid != '' AND pickup_ms IS NOT NULL
GROUP BY medallion, licenseid, pickup_ms
