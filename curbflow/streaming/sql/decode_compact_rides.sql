SELECT * EXCLUDE (arrived_at) FROM compact_rides
