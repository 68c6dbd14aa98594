WITH counted AS (
    SELECT msg_offset, medallion, total, count(total) OVER so_far AS count_total, row_number() OVER so_far AS ride_no
    FROM taxi_rides
    WINDOW so_far AS (PARTITION BY medallion ORDER BY msg_offset)
)
SELECT msg_offset, true AS is_add, medallion, count_total FROM counted WHERE ride_no = 1 OR total IS NOT NULL
UNION ALL
SELECT msg_offset, false, medallion, count_total - 1 FROM counted WHERE ride_no > 1 AND total IS NOT NULL
