WITH handovers AS (
    SELECT *, licenseid IS DISTINCT FROM lag(licenseid) OVER (PARTITION BY medallion ORDER BY pickup_at, msg_offset)
        AS is_handover
    FROM located_rides
    WHERE medallion IS NOT NULL AND licenseid IS NOT NULL AND pickup_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_handover) OVER (PARTITION BY medallion ORDER BY pickup_at, msg_offset) AS period_no
    FROM handovers
)
SELECT medallion, period_no, licenseid, min(pickup_at) AS valid_from,
    lead(min(pickup_at)) OVER (PARTITION BY medallion ORDER BY period_no) AS valid_to, count(*) AS rides
FROM numbered
GROUP BY medallion, period_no, licenseid
