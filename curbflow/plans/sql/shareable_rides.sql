WITH used AS (
    SELECT msg_offset, licenseid, pickup_s, pickup_cell AS origin, dropoff_cell AS destination
    FROM located_rides
    WHERE pickup_s + pickup_cell + dropoff_cell IS NOT NULL
)
SELECT a.msg_offset, count(*) AS partners,
    min_by(b.msg_offset, (abs(a.pickup_s - b.pickup_s), b.msg_offset)) AS best_partner,
    min(abs(a.pickup_s - b.pickup_s)) AS gap_secs
FROM used a
JOIN used b ON b.pickup_s BETWEEN a.pickup_s - 600 AND a.pickup_s + 600
WHERE a.licenseid != b.licenseid
    AND abs(a.origin % 250 - b.origin % 250) <= 2 AND abs(a.origin // 250 - b.origin // 250) <= 2
    AND abs(a.destination % 250 - b.destination % 250) <= 2 AND abs(a.destination // 250 - b.destination // 250) <= 2
GROUP BY a.msg_offset
