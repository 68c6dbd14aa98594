SELECT medallion, dropoff_at::DATE AS dropoff_date, count(*) AS rides, sum(finite_total) AS sum_total,
    count(DISTINCT arrived_at::DATE)::INT AS loads, max(arrived_at::DATE) AS last_load
FROM located_rides
WHERE dropoff_at IS NOT NULL
GROUP BY ALL
