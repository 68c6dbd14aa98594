WITH used AS (
    SELECT * FROM located_rides WHERE medallion IS NOT NULL AND pickup_s IS NOT NULL AND dropoff_s IS NOT NULL
), freed AS (
    SELECT d.*, n.pickup_s AS hired_again_s
    FROM used d ASOF LEFT JOIN used n ON n.medallion = d.medallion AND d.dropoff_s < n.pickup_s
    WHERE d.dropoff_cell IS NOT NULL
), nearest AS (
    SELECT p.msg_offset, f.msg_offset AS vacant_offset,
        sqrt(pow((p.pickuplon::DOUBLE - f.dropofflon) * 84300, 2)
            + pow((p.pickuplat::DOUBLE - f.dropofflat) * 111000, 2)) AS metres,
        p.pickup_s - f.dropoff_s AS free_secs
    FROM used p JOIN freed f ON f.dropoff_s BETWEEN p.pickup_s - 600 AND p.pickup_s
    WHERE p.pickup_cell IS NOT NULL AND p.medallion != f.medallion AND metres <= 500
        AND (f.hired_again_s <= p.pickup_s) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY p.msg_offset ORDER BY metres, f.msg_offset) = 1
)
SELECT msg_offset, vacant_offset, metres, free_secs
FROM used LEFT JOIN nearest USING (msg_offset)
WHERE pickup_cell IS NOT NULL
