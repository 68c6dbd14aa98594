SELECT c.msg_offset AS compact_offset, r.msg_offset AS raw_offset, c.medallion, r.payment_type, r.tip_amount
FROM compact_rides c
LEFT JOIN raw_rides r
    ON c.medallion = r.medallion AND c.licenseid = r.licenseid AND c.pickuptime = epoch_ms(r.pickup_at)
    AND abs(epoch_us(c.arrived_at) - epoch_us(r.arrived_at)) <= 600000000
