SELECT dropoff_cell AS area, count(*) AS rides, count(total) AS count_total,
    (-(74.05e0 - 0.0014e0 * (dropoff_cell % 250) - 0.0007e0))::FLOAT AS centre_lon,
    (41 - 0.00125e0 * (dropoff_cell // 250) - 0.000625e0)::FLOAT AS centre_lat
FROM located_rides
WHERE dropoff_cell IS NOT NULL
GROUP BY dropoff_cell
