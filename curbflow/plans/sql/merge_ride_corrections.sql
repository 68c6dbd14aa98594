SELECT r.* EXCLUDE (arrived_at), deliveries
FROM taxi_rides r
JOIN (
    SELECT max(msg_offset) AS msg_offset, count(*) AS deliveries
    FROM located_rides
    WHERE medallion IS NOT NULL AND licenseid IS NOT NULL AND pickup_at IS NOT NULL
    GROUP BY medallion, licenseid, pickuptime
) USING (msg_offset)
