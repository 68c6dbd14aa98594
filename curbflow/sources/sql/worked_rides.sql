-- The last delivery of each known driver's rides with valid times.
SELECT *, finite_total AS takings, dropoff_s - pickup_s BETWEEN 1 AND 86400 AS is_plausible
FROM canonical_rides
WHERE licenseid != '' AND dropoff_s - pickup_s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY medallion, licenseid, pickup_s, dropoff_s ORDER BY msg_offset DESC) = 1
