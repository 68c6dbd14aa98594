WITH histograms AS (
    SELECT day, field,
        CASE WHEN value IS NULL THEN 'null' WHEN NOT isfinite(value) THEN 'not finite'
             WHEN value < 0 THEN 'negative' WHEN value = 0 THEN 'zero'
             ELSE len(list_filter(range(-11, 13), lambda power: value >= pow(2, power)))::VARCHAR END AS bin,
        count(*) AS n
    FROM (
        SELECT arrived_at::DATE AS day,
            COLUMNS(['trip_time_in_secs', 'trip_distance', 'fare_amount', 'tip_amount', 'tolls_amount', 'total'])
                ::DOUBLE
        FROM taxi_rides
    ) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (day))))
    GROUP BY ALL
), bins AS (
    SELECT load_date, field, sum(if(day = load_date, n, 0)) AS today, sum(if(day < load_date, n, 0)) AS earlier,
        (today + 0.5e0) / sum(today + 0.5e0) OVER (PARTITION BY load_date, field) AS p,
        (earlier + 0.5e0) / sum(earlier + 0.5e0) OVER (PARTITION BY load_date, field) AS q
    FROM (SELECT DISTINCT day AS load_date FROM histograms) JOIN histograms ON load_date - day BETWEEN 0 AND 7
    GROUP BY load_date, field, bin
)
SELECT load_date, field, sum(today)::BIGINT AS rides, sum(earlier)::BIGINT AS baseline_rides,
    sum((p - q) * ln(p / q)) AS psi, psi > 0.25 AND least(rides, baseline_rides) >= 200 AS has_drifted
FROM bins
GROUP BY load_date, field
HAVING baseline_rides > 0
