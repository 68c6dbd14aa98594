SELECT area, count(*) AS rides, count(total) AS count_total,
    (-(74.05e0 - 0.0014e0 * (area % 250) - 0.0007e0))::FLOAT AS centre_lon,
    (41 - 0.00125e0 * (area // 250) - 0.000625e0)::FLOAT AS centre_lat
FROM raw_rides
WHERE dropofflon::DOUBLE BETWEEN -74.05 AND -73.7 AND dropofflat::DOUBLE BETWEEN 40.5 AND 41
GROUP BY area
