WITH ranges AS (
    SELECT partition_id, min(partition_offset) AS first_offset, max(partition_offset) AS last_offset,
        count(*) AS deliveries, count(*) - count(DISTINCT partition_offset) AS redeliveries,
        min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM (
        SELECT *, partition_offset - dense_rank() OVER (PARTITION BY partition_id ORDER BY partition_offset) AS run
        FROM text_avro_messages
    )
    GROUP BY partition_id, run
)
SELECT *, first_offset - lag(last_offset) OVER (PARTITION BY partition_id ORDER BY first_offset) - 1 AS missing_before
FROM ranges
