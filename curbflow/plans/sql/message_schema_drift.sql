WITH members AS (
    SELECT arrived_at, member.key AS field_name,
        CASE WHEN member.type = 'VARCHAR' THEN 'string'
             WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower(member.type) END AS json_kind,
        CASE WHEN member.key IN ('medallion', 'licenseId', 'pickUpTime', 'dropOffTime', 'payment_type') THEN 'string'
             WHEN member.key IN (
                 'trip_time_in_secs', 'trip_distance', 'pickUpLon', 'pickUpLat', 'dropOffLon', 'dropOffLat',
                 'fare_amount', 'surcharge', 'mta_tax', 'tip_amount', 'tolls_amount', 'total'
             ) THEN 'number' END AS declared
    FROM raw_objects, LATERAL json_each(doc) AS member
)
SELECT field_name, json_kind, count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
    CASE WHEN declared IS NULL THEN 'unknown_key' WHEN json_kind IN ('null', declared) THEN 'ok'
         ELSE 'wrong_kind' END AS verdict
FROM members
GROUP BY field_name, json_kind, declared
