WITH RECURSIVE drove AS (
    SELECT DISTINCT medallion, licenseid FROM taxi_rides WHERE medallion != '' AND licenseid != ''
), pools(medallion, pool_id) USING KEY (medallion) AS (
    SELECT DISTINCT medallion, medallion FROM drove
    UNION ALL
    SELECT b.medallion, min(changed.pool_id)
    FROM pools changed
    JOIN drove a USING (medallion)
    JOIN drove b USING (licenseid)
    JOIN recurring.pools known ON known.medallion = b.medallion
    WHERE changed.pool_id < known.pool_id
    GROUP BY b.medallion
), members AS (
    SELECT 'taxi' AS kind, medallion AS member_id, pool_id FROM pools
    UNION
    SELECT 'driver', licenseid, pool_id FROM drove JOIN pools USING (medallion)
)
SELECT *, count(*) FILTER (kind = 'taxi') OVER (PARTITION BY pool_id) AS pool_taxis,
    count(*) FILTER (kind = 'driver') OVER (PARTITION BY pool_id) AS pool_drivers
FROM members
