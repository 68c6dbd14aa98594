WITH hours AS (
    SELECT cell, date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (ride_end = 'pickup') AS pickups, count(*) FILTER (ride_end = 'dropoff') AS dropoffs
    FROM city_ends
    GROUP BY ALL
)
SELECT *, dropoffs - pickups AS net,
    (sum(dropoffs - pickups) OVER (PARTITION BY cell, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM hours
