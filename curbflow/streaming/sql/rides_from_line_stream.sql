SELECT file_name, line_no, verdict, medallion, licenseid,
    epoch_ms(pickup_at) AS pickuptime, epoch_ms(dropoff_at) AS dropofftime,
    pickuplon, pickuplat, dropofflon, dropofflat, total
FROM judged_lines
WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT file_name, line_no, verdict FROM judged_lines WHERE verdict != 'ok'
