SELECT min(msg_offset) AS msg_offset, * EXCLUDE (msg_offset, arrived_at) FROM taxi_rides GROUP BY ALL
