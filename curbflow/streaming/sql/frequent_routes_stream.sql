WITH counts AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, dropoff_at) + to_minutes(ahead) AS window_end, pickup_cell, dropoff_cell,
        count(*) AS rides, max(dropoff_at) AS latest
    FROM (SELECT *, unnest([10, 20, 30]) AS ahead FROM located_rides)
    WHERE dropoff_at IS NOT NULL AND pickup_cell IS NOT NULL AND dropoff_cell IS NOT NULL
    GROUP BY ALL
)
SELECT window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY rides DESC, latest DESC, pickup_cell, dropoff_cell))::INT
        AS place,
    pickup_cell, dropoff_cell, rides
FROM counts
QUALIFY place <= 10
