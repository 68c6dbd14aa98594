WITH seen AS (
    SELECT time_bucket(INTERVAL 5 SECOND, dropoff_at) AS window_start, window_start + INTERVAL 5 SECOND AS window_end,
        max(dropoff_at) OVER (ORDER BY msg_offset) AS latest_so_far, max(dropoff_at) OVER () AS latest
    FROM located_rides
    WHERE dropoff_at IS NOT NULL
)
SELECT window_start, window_end, count(*) AS rides
FROM seen
WHERE latest_so_far < window_end AND latest >= window_end
GROUP BY ALL
