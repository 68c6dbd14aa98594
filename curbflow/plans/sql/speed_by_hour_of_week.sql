SELECT isodow(pickup_at)::INT AS week_day, hour(pickup_at)::INT AS hour_of_day, count(*) AS rides,
    3600 * sum(trip_distance::DOUBLE) / sum(trip_time_in_secs) AS overall_mph,
    list_sort(list(mph))[(count(*) + 9) // 10] AS p10_mph, list_sort(list(mph))[(count(*) + 1) // 2] AS median_mph
FROM (SELECT *, 3600 * trip_distance::DOUBLE / trip_time_in_secs AS mph FROM located_rides)
WHERE pickup_at IS NOT NULL AND trip_time_in_secs >= 60 AND trip_distance > 0 AND trip_distance <= 100
GROUP BY ALL
