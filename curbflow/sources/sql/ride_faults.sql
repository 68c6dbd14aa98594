-- One row per ride and fault.
SELECT * FROM (
    SELECT msg_offset, unnest([
        CASE WHEN (regexp_full_match(medallion, '[0-9A-F]{32}') AND regexp_full_match(licenseid, '[0-9A-F]{32}'))
            IS NOT TRUE THEN 'bad_id' END,
        CASE WHEN pickup_at IS NULL OR dropoff_at IS NULL THEN 'bad_time' END,
        CASE WHEN dropoff_at < pickup_at THEN 'backwards' END,
        CASE WHEN pickup_cell IS NULL OR dropoff_cell IS NULL THEN 'outside_box' END,
        CASE WHEN finite_total IS NULL OR finite_total < 0 THEN 'bad_total' END,
        CASE WHEN isfinite(fare_amount) AND isfinite(surcharge) AND isfinite(mta_tax) AND isfinite(tip_amount)
            AND isfinite(tolls_amount)
            AND abs(finite_total - (fare_amount::DOUBLE + surcharge + mta_tax + tip_amount + tolls_amount)) > 0.01
            THEN 'total_mismatch' END
    ]) AS fault
    FROM located_rides
)
WHERE fault IS NOT NULL
