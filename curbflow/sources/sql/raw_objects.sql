-- The raw messages that are one JSON object.
SELECT msg_offset, arrived_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
FROM raw_messages
WHERE json_type(doc) = 'OBJECT'
