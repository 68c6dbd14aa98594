SELECT medallion, msg_offset, licenseid, dropoff_at AS seen_at, dropofflon AS lon, dropofflat AS lat,
    dropoff_cell AS cell
FROM located_rides
WHERE medallion IS NOT NULL AND dropoff_at IS NOT NULL AND dropoff_cell IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY medallion ORDER BY dropoff_at DESC, msg_offset DESC) = 1
