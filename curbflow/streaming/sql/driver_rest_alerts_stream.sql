WITH RECURSIVE pickups AS (
    SELECT DISTINCT licenseid, pickup_at FROM located_rides WHERE licenseid IS NOT NULL AND pickup_at IS NOT NULL
), shifts AS (
    SELECT licenseid, min(pickup_at) AS shift_start FROM pickups GROUP BY licenseid
    UNION ALL
    SELECT licenseid, min(pickup_at)
    FROM shifts JOIN pickups USING (licenseid)
    WHERE pickup_at > shift_start + INTERVAL 20 HOUR
    GROUP BY licenseid
)
SELECT licenseid, pickup_at, shift_start, date_diff('second', shift_start, pickup_at) - 43200 AS secs_over
FROM shifts JOIN pickups USING (licenseid)
WHERE secs_over BETWEEN 1 AND 28800
