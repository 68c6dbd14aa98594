-- For micro-batches in which no ride is late. The watermark starts at the epoch.
WITH events AS (
    SELECT *, dropoff_at AS event_time
    FROM located_rides
    WHERE dropoff_at <= arrived_at AND dropoff_cell IS NOT NULL
        AND trip_time_in_secs >= 60 AND trip_distance > 0 AND trip_distance <= 100
), quarters AS (
    SELECT dropoff_cell % 250 // 25 + 10 * (dropoff_cell // 6250) AS zone_id,
        time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS window_end,
        count(*) AS rides, sum(trip_distance::DOUBLE) AS miles, sum(trip_time_in_secs) / 3600 AS hours,
        lag(window_end) OVER (PARTITION BY zone_id ORDER BY window_end) AS previous_end
    FROM events
    WHERE window_end > TIMESTAMP '1970-01-01' AND window_end <= (SELECT max(event_time) - INTERVAL 5 MINUTE FROM events)
    GROUP BY zone_id, window_end
), weighted AS (
    SELECT q.zone_id, q.window_end, q.rides, q.miles / q.hours AS mph, earlier.miles, earlier.hours,
        pow(0.5, date_diff('second', earlier.window_end, q.previous_end) / 3600) AS weight
    FROM quarters q LEFT JOIN quarters earlier ON earlier.zone_id = q.zone_id AND earlier.window_end < q.window_end
)
SELECT zone_id, window_end, rides, mph, sum(weight * miles) / sum(weight * hours) AS recent_mph,
    (rides >= 3 AND mph < 0.7 * recent_mph) IS TRUE AS is_slowdown
FROM weighted
GROUP BY zone_id, window_end, rides, mph
