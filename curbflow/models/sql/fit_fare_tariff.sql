-- Regress fare and minutes on miles; the price per minute is the slope between what is left of the two.
WITH used AS (
    SELECT trip_distance::DOUBLE AS miles, trip_time_in_secs / 60 AS mins, fare_amount::DOUBLE AS fare
    FROM taxi_rides
    WHERE trip_distance > 0 AND trip_distance <= 100 AND trip_time_in_secs BETWEEN 60 AND 10800
        AND fare_amount > 0 AND fare_amount <= 500
), remainders AS (
    SELECT *, fare - miles * regr_slope(fare, miles) OVER () AS fare_left,
        mins - miles * regr_slope(mins, miles) OVER () AS mins_left
    FROM used
), timed AS (
    SELECT *, regr_slope(fare_left, mins_left) OVER () AS rate, fare - rate * mins AS untimed FROM remainders
)
SELECT count(*) AS rides, regr_intercept(untimed, miles) AS base_fare, regr_slope(untimed, miles) AS per_mile,
    any_value(rate) AS per_minute, stddev_pop(fare_left - rate * mins_left) AS rmse
FROM timed
