-- The compact messages that are one JSON object in UTF-8, as typed rides.
SELECT msg_offset, arrived_at,
    doc ->> 'medallion' AS medallion,
    doc ->> 'licenseId' AS licenseid,
    try_cast(regexp_extract((doc -> 'pickUpTime')::VARCHAR, '^-?\d+$') AS BIGINT) AS pickuptime,
    try_cast(regexp_extract((doc -> 'dropOffTime')::VARCHAR, '^-?\d+$') AS BIGINT) AS dropofftime,
    try_cast((doc -> 'pickUpLon')::VARCHAR AS FLOAT) AS pickuplon,
    try_cast((doc -> 'pickUpLat')::VARCHAR AS FLOAT) AS pickuplat,
    try_cast((doc -> 'dropOffLon')::VARCHAR AS FLOAT) AS dropofflon,
    try_cast((doc -> 'dropOffLat')::VARCHAR AS FLOAT) AS dropofflat,
    try_cast((doc -> 'total')::VARCHAR AS FLOAT) AS total
FROM (SELECT *, try(decode(payload)::JSON) AS doc FROM compact_messages)
WHERE json_type(doc) = 'OBJECT'
