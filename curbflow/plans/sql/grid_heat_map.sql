WITH cells AS (
    SELECT cell::INT AS cell, coalesce(pickups, 0) AS pickups, coalesce(dropoffs, 0) AS dropoffs
    FROM range(100000) grid(cell)
    LEFT JOIN (SELECT pickup_cell AS cell, count(*) AS pickups FROM located_rides GROUP BY ALL) USING (cell)
    LEFT JOIN (SELECT dropoff_cell AS cell, count(*) AS dropoffs FROM located_rides GROUP BY ALL) USING (cell)
), in_rows AS (
    SELECT *, sum(dropoffs) OVER (PARTITION BY cell // 250 ORDER BY cell ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
        AS three
    FROM cells
)
SELECT cell,
    (-(74.05e0 - 0.0014e0 * (cell % 250) - 0.0007e0))::FLOAT AS centre_lon,
    (41 - 0.00125e0 * (cell // 250) - 0.000625e0)::FLOAT AS centre_lat,
    pickups, dropoffs,
    (sum(three) OVER (PARTITION BY cell % 250 ORDER BY cell ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING))::BIGINT
        AS dropoffs_nearby
FROM in_rows
