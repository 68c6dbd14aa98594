WITH pieces AS (
    SELECT medallion, day, greatest(pickup_at, day) AS busy_from, least(dropoff_at, day + INTERVAL 1 DAY) AS busy_to
    FROM (
        SELECT *, unnest(range(pickup_at::DATE::TIMESTAMP, dropoff_at, INTERVAL 1 DAY)) AS day
        FROM located_rides
        WHERE medallion IS NOT NULL AND dropoff_s - pickup_s BETWEEN 1 AND 86400
    )
), changes AS (
    SELECT medallion, day, moment, sum(step) AS change,
        sum(sum(step)) OVER (PARTITION BY medallion, day ORDER BY moment) AS aboard
    FROM (SELECT *, unnest([busy_from, busy_to]) AS moment, unnest([1, -1]) AS step FROM pieces)
    GROUP BY medallion, day, moment
), periods AS (
    SELECT *, date_diff('second', lag(moment) OVER (PARTITION BY medallion, day ORDER BY moment), moment) AS secs
    FROM changes
    WHERE aboard IN (0, change)
)
SELECT medallion, day::DATE AS ride_date, sum(secs)::BIGINT AS occupied_secs, count(*) AS stretches,
    max(secs) AS longest_secs
FROM periods
WHERE aboard = 0
GROUP BY ALL
