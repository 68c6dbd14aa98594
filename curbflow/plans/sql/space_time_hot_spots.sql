WITH slots AS (
    SELECT cell, hour_of_day, coalesce(dropoffs, 0) AS dropoffs
    FROM (SELECT (range // 24)::INT AS cell, (range % 24)::INT AS hour_of_day FROM range(2400000))
    LEFT JOIN (
        SELECT dropoff_cell AS cell, hour(dropoff_at) AS hour_of_day, count(*) AS dropoffs
        FROM located_rides
        GROUP BY ALL
    ) USING (cell, hour_of_day)
), around AS (
    SELECT cell + step % 3 - 1 + 250 * (step // 3 % 3 - 1) AS near_cell,
        (hour_of_day + 23 + step // 9) % 24 AS near_hour,
        sum(dropoffs)::BIGINT AS nearby
    FROM (SELECT *, unnest(range(27)) AS step FROM slots WHERE dropoffs > 0)
    WHERE cell % 250 + step % 3 - 1 BETWEEN 0 AND 249
    GROUP BY ALL
), sized AS (
    SELECT slots.*, nearby, 3e0 * if(cell % 250 IN (0, 249), 2, 3) * if(cell // 250 IN (0, 399), 2, 3) AS w,
        (SELECT avg(dropoffs) FROM slots) AS m, (SELECT stddev_pop(dropoffs) FROM slots) AS s
    FROM slots JOIN around ON near_cell = cell AND near_hour = hour_of_day
)
SELECT cell, hour_of_day, dropoffs, nearby, (nearby - m * w) / (s * sqrt((2400000 * w - w * w) / 2399999)) AS z_score
FROM sized
WHERE s > 0 AND z_score > 2.58
