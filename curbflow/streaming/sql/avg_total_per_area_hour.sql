SELECT dropoff_cell AS area, date_trunc('hour', dropoff_at) AS hour_start, count(*) AS rides,
    avg(finite_total) AS avg_total
FROM located_rides
WHERE dropoff_cell IS NOT NULL AND dropoff_at IS NOT NULL
GROUP BY ALL
