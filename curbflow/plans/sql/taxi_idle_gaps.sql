WITH firsts AS (
    SELECT *
    FROM located_rides
    WHERE medallion IS NOT NULL AND pickup_s IS NOT NULL AND dropoff_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY medallion, pickup_s, dropoff_s ORDER BY msg_offset) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY medallion ORDER BY pickup_s, dropoff_s) AS ride_no FROM firsts
)
SELECT r.msg_offset, r.medallion, p.msg_offset AS previous_offset, r.pickup_s - p.dropoff_s AS idle_secs,
    CASE WHEN r.pickup_cell IS NOT NULL AND p.dropoff_cell IS NOT NULL THEN sqrt(
        pow((r.pickuplon::DOUBLE - p.dropofflon) * 84300, 2) + pow((r.pickuplat::DOUBLE - p.dropofflat) * 111000, 2)
    ) END AS empty_metres
FROM numbered r JOIN numbered p ON p.medallion = r.medallion AND p.ride_no = r.ride_no - 1
