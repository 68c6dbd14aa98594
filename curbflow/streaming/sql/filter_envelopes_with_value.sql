SELECT msg_offset, payload
FROM envelope_messages
WHERE CASE WHEN json_valid(payload) THEN list_contains(json_keys(payload), 'value') END
