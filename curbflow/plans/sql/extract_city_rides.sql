SELECT msg_offset, medallion, licenseid, 1000 * pickup_s AS pickuptime, 1000 * dropoff_s AS dropofftime,
    pickuplon, pickuplat, dropofflon, dropofflat, total
FROM located_rides
WHERE pickup_s + dropoff_s + pickup_cell + dropoff_cell IS NOT NULL
