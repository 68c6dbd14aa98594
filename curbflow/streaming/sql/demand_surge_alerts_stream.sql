WITH hours AS (
    SELECT cell, date_trunc('hour', moment) AS hour_start, count(*) AS pickups
    FROM city_ends
    WHERE ride_end = 'pickup'
    GROUP BY ALL
)
SELECT now.cell, now.hour_start, now.pickups, coalesce(sum(earlier.pickups), 0)::BIGINT AS prior_pickups
FROM hours now
LEFT JOIN hours earlier
    ON earlier.cell = now.cell AND date_diff('hour', earlier.hour_start, now.hour_start) BETWEEN 1 AND 24
GROUP BY now.cell, now.hour_start, now.pickups
HAVING now.pickups >= 3 AND 6 * now.pickups > prior_pickups
