WITH rested AS (
    SELECT *, pickup_s - max(dropoff_s) OVER (
        PARTITION BY licenseid ORDER BY pickup_s, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS rest_secs
    FROM worked_rides
    WHERE is_plausible
), shifts AS (
    SELECT licenseid, max(dropoff_s) - min(pickup_s) AS secs, sum(coalesce(round(100 * takings), 0)) AS cents,
        max(msg_offset) AS msg_offset
    FROM (
        SELECT *, count(*) FILTER (rest_secs >= 14400) OVER (PARTITION BY licenseid ORDER BY pickup_s) AS shift_no
        FROM rested
    )
    GROUP BY licenseid, shift_no
), drivers AS (
    SELECT licenseid, count(*) AS shifts, sum(secs) / 3600 AS hours, 36 * sum(cents) / sum(secs) AS per_hour,
        row_number() OVER (ORDER BY per_hour DESC, max(msg_offset)) AS place
    FROM shifts
    GROUP BY licenseid
)
SELECT *
FROM (SELECT *, (10 * (place - 1) // count(*) OVER () + 1)::INT AS decile FROM drivers)
RIGHT JOIN (
    SELECT licenseid, count(*) FILTER (NOT is_plausible) AS rides_left_out FROM worked_rides GROUP BY licenseid
) USING (licenseid)
