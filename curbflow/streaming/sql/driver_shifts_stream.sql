WITH rested AS (
    SELECT *, pickup_s - max(dropoff_s) OVER (
        PARTITION BY licenseid ORDER BY pickup_s, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS rest_secs
    FROM located_rides
    WHERE licenseid IS NOT NULL AND dropoff_s >= pickup_s
), numbered AS (
    SELECT *, count(*) FILTER (rest_secs >= 14400) OVER (PARTITION BY licenseid ORDER BY pickup_s) AS shift_no
    FROM rested
)
SELECT licenseid, min(pickup_at) AS shift_start, max(dropoff_at) AS shift_end, count(*) AS rides,
    sum(finite_total) AS sum_total
FROM numbered
GROUP BY licenseid, shift_no
