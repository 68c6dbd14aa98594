-- Each pick-up and drop-off that has a valid time and lies in the box.
SELECT * FROM (
    SELECT 'pickup' AS ride_end, pickup_at AS moment, pickup_cell AS cell FROM located_rides
    UNION ALL
    SELECT 'dropoff', dropoff_at, dropoff_cell FROM located_rides
)
WHERE moment IS NOT NULL AND cell IS NOT NULL
