SELECT r.msg_offset, d.msg_offset AS donor_offset, d.dropofflon AS lon, d.dropofflat AS lat, d.dropoff_cell AS cell
FROM located_rides r
LEFT JOIN located_rides d
    ON d.medallion = r.medallion AND d.licenseid = r.licenseid AND d.pickup_s < r.pickup_s
    AND d.dropoff_cell IS NOT NULL AND r.pickup_s - d.dropoff_s BETWEEN 0 AND 1800
WHERE (isfinite(r.pickuplon) AND isfinite(r.pickuplat)) IS NOT TRUE OR (r.pickuplon = 0 AND r.pickuplat = 0)
QUALIFY row_number() OVER (PARTITION BY r.msg_offset ORDER BY d.dropoff_s DESC, d.msg_offset DESC) = 1
