WITH used AS (
    SELECT if(regexp_full_match(licenseid, '[0-9A-F]{32}'), licenseid, NULL) AS licenseid, pickup_cell, dropoff_cell,
        pickup_cell % 250 // 25 + 10 * (pickup_cell // 6250) AS origin,
        dropoff_cell % 250 // 25 + 10 * (dropoff_cell // 6250) AS destination,
        date_trunc('hour', pickup_at) AS hour, date_trunc('day', pickup_at)::TIMESTAMP AS day
    FROM canonical_rides
    WHERE pickup_s + pickup_cell + dropoff_cell IS NOT NULL
), first_try AS (
    SELECT *, count(DISTINCT licenseid) OVER (PARTITION BY pickup_cell, dropoff_cell, hour) >= 5 AS safe FROM used
), second_try AS (
    SELECT * REPLACE (count(DISTINCT licenseid) OVER (PARTITION BY origin, destination, hour) >= 5 AS safe)
    FROM first_try WHERE NOT first_try.safe
), third_try AS (
    SELECT * REPLACE (count(DISTINCT licenseid) OVER (PARTITION BY origin, destination, day) >= 5 AS safe)
    FROM second_try WHERE NOT second_try.safe
), last_try AS (
    SELECT * REPLACE (count(DISTINCT licenseid) OVER (PARTITION BY day) >= 5 AS safe)
    FROM third_try WHERE NOT third_try.safe
), placed(level, pickup_area, dropoff_area, period_start) AS (
    SELECT 'cell_hour', pickup_cell, dropoff_cell, hour FROM first_try WHERE safe
    UNION ALL SELECT 'zone_hour', origin, destination, hour FROM second_try WHERE safe
    UNION ALL SELECT 'zone_day', origin, destination, day FROM third_try WHERE safe
    UNION ALL SELECT if(safe, 'city_day', 'withheld'), NULL, NULL, if(safe, day, NULL) FROM last_try
)
SELECT *, count(*) AS rides FROM placed GROUP BY ALL
