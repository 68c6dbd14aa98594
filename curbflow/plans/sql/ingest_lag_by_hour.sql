WITH lags AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start,
        floor((epoch_us(arrived_at) - epoch_us(dropoff_at)) / 1000)::BIGINT AS lag_ms
    FROM located_rides
    WHERE dropoff_at IS NOT NULL
)
SELECT hour_start, count(*) AS rides,
    list_sort(list(lag_ms))[(count(*) + 1) // 2] AS p50_lag_ms,
    list_sort(list(lag_ms))[(99 * count(*) + 99) // 100] AS p99_lag_ms,
    max(lag_ms) AS max_lag_ms, count(*) FILTER (lag_ms > 60000) AS over_minute
FROM lags
GROUP BY hour_start
