WITH ordered AS (
    SELECT *, max(arrived_at) OVER (PARTITION BY partition_id ORDER BY partition_offset) AS ordered_at
    FROM (SELECT DISTINCT * FROM text_avro_messages)
)
SELECT partition_id, partition_offset,
    row_number() OVER (ORDER BY ordered_at, partition_id, partition_offset) - 1 AS msg_offset,
    arrived_at, ordered_at, octet_length(payload)::INT AS payload_bytes
FROM ordered
