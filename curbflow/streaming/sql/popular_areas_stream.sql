SELECT time_bucket(INTERVAL 5 MINUTE, moment) + to_minutes(ahead) AS window_end, cell, ride_end, count(*) AS rides,
    (-(74.05e0 - 0.0014e0 * (cell % 250) - 0.0007e0))::FLOAT AS centre_lon,
    (41 - 0.00125e0 * (cell // 250) - 0.000625e0)::FLOAT AS centre_lat
FROM (SELECT *, unnest([5, 10, 15]) AS ahead FROM city_ends)
GROUP BY window_end, cell, ride_end
HAVING count(*) >= 3
