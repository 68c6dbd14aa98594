WITH used AS (
    SELECT DISTINCT medallion, licenseid, pickup_at, dropoff_at
    FROM located_rides
    WHERE dropoff_s - pickup_s BETWEEN 1 AND 86400
)
SELECT minute_at, count(*) AS rides
FROM (SELECT *, unnest(range(date_trunc('minute', pickup_at), dropoff_at, INTERVAL 1 MINUTE)) AS minute_at FROM used)
WHERE minute_at >= pickup_at
GROUP BY minute_at
