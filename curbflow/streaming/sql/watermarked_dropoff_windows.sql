-- For one micro-batch, whose watermark starts at the epoch and ends at the latest event.
WITH events AS (
    SELECT dropoff_at AS event_time, finite_total FROM located_rides WHERE dropoff_at <= arrived_at
)
SELECT time_bucket(INTERVAL 5 SECOND, event_time) AS window_start, window_start + INTERVAL 5 SECOND AS window_end,
    count(*) AS rides, sum(finite_total) AS sum_total
FROM events
WHERE window_end > TIMESTAMP '1970-01-01' AND window_end <= (SELECT max(event_time) FROM events)
GROUP BY window_start
