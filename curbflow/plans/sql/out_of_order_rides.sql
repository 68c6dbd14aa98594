SELECT msg_offset, dropoff_at, max(dropoff_at) OVER (ORDER BY msg_offset) AS high_water,
    date_diff('second', dropoff_at, high_water) AS seconds_behind
FROM located_rides
QUALIFY dropoff_at < high_water
