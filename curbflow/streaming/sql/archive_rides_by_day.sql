SELECT dropoff_at::DATE AS dropoff_date, count(*) AS rides,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    sum(total::DOUBLE) FILTER (isfinite(total)) AS sum_total
FROM raw_rides
GROUP BY ALL
