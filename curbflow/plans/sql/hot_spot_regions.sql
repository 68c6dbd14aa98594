WITH RECURSIVE busy AS (
    SELECT dropoff_cell AS cell, count(*) AS dropoffs
    FROM located_rides
    WHERE dropoff_cell IS NOT NULL
    GROUP BY dropoff_cell
    QUALIFY count(*) >= avg(count(*)) OVER ()
), adjoining AS (
    SELECT a.cell, b.cell AS other
    FROM (SELECT cell, unnest([-251, -250, -249, -1, 1, 249, 250, 251]) AS step FROM busy) a
    JOIN busy b ON b.cell = a.cell + step AND abs(a.cell % 250 - b.cell % 250) <= 1
), regions(cell, region_id) USING KEY (cell) AS (
    SELECT cell, cell FROM busy
    UNION ALL
    SELECT other, min(changed.region_id)
    FROM regions changed JOIN adjoining USING (cell) JOIN recurring.regions known ON known.cell = other
    WHERE changed.region_id < known.region_id
    GROUP BY other
)
SELECT cell, dropoffs, region_id, count(*) OVER (PARTITION BY region_id) AS region_cells,
    (sum(dropoffs) OVER (PARTITION BY region_id))::BIGINT AS region_dropoffs
FROM busy JOIN regions USING (cell)
