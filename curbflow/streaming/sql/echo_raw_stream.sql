SELECT msg_offset, payload FROM raw_messages WHERE regexp_matches(payload, '[^\x00-\x20]')
