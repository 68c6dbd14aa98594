WITH used AS (
    SELECT min(msg_offset) AS msg_offset, medallion, pickup_s, dropoff_s
    FROM located_rides
    WHERE dropoff_s > pickup_s
    GROUP BY medallion, licenseid, pickup_s, dropoff_s
)
SELECT a.msg_offset, a.medallion, count(*) AS other_rides,
    sum(least(a.dropoff_s, b.dropoff_s) - greatest(a.pickup_s, b.pickup_s))::BIGINT AS overlap_secs
FROM used a
JOIN used b
    ON a.medallion = b.medallion AND a.msg_offset != b.msg_offset
    AND a.pickup_s < b.dropoff_s AND b.pickup_s < a.dropoff_s
GROUP BY ALL
