WITH waits AS (
    SELECT *, lead(pickup_s) OVER in_turn - dropoff_s AS wait_secs, lead(takings) OVER in_turn AS next_total
    FROM worked_rides
    WINDOW in_turn AS (PARTITION BY licenseid ORDER BY pickup_s, msg_offset)
)
SELECT dropoff_cell % 250 // 25 + 10 * (dropoff_cell // 6250) AS zone_id, hour(dropoff_at)::INT AS hour_of_day,
    count(*) AS dropoffs, count(*) FILTER (wait_secs BETWEEN 0 AND 3600) AS hired,
    quantile_disc(wait_secs, 0.5) FILTER (wait_secs BETWEEN 0 AND 3600) AS median_wait_secs,
    avg(next_total) FILTER (wait_secs BETWEEN 0 AND 3600) AS avg_next_total
FROM waits
WHERE dropoff_cell IS NOT NULL
GROUP BY ALL
