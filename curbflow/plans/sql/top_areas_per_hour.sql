WITH counts AS (
    SELECT date_trunc('hour', moment) AS hour_start, cell, count(*) AS rides
    FROM city_ends
    WHERE ride_end = 'dropoff'
    GROUP BY ALL
)
SELECT c.hour_start, (row_number() OVER (PARTITION BY c.hour_start ORDER BY c.rides DESC, c.cell))::INT AS place,
    c.cell, c.rides, c.rides / sum(c.rides) OVER (PARTITION BY c.hour_start) AS share,
    coalesce(p.rides, 0) AS previous_rides
FROM counts c LEFT JOIN counts p ON p.cell = c.cell AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
QUALIFY place <= 10
