WITH RECURSIVE routes AS (
    SELECT pickup_cell, dropoff_cell, count(*) AS rides, quantile_disc(dropoff_s - pickup_s, 0.5) AS secs
    FROM located_rides
    WHERE pickup_cell != dropoff_cell AND dropoff_s > pickup_s
    GROUP BY ALL
), busiest AS (
    SELECT pickup_cell AS hub FROM routes GROUP BY pickup_cell ORDER BY sum(rides) DESC, pickup_cell LIMIT 1
), paths(cell, hub, best) USING KEY (cell) AS (
    SELECT hub, hub, [0, 0]::BIGINT[] FROM busiest
    UNION ALL
    SELECT dropoff_cell, changed.hub, min([changed.best[1] + secs, changed.best[2] + 1])
    FROM paths changed
    JOIN routes ON pickup_cell = changed.cell
    LEFT JOIN recurring.paths known ON known.cell = dropoff_cell
    WHERE known.best IS NULL OR [changed.best[1] + secs, changed.best[2] + 1] < known.best
    GROUP BY dropoff_cell, changed.hub
)
SELECT cell, hub, best[1] AS travel_secs, best[2]::INT AS legs FROM paths
