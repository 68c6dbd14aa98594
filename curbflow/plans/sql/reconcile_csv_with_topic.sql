WITH in_files AS (
    SELECT medallion, licenseid, pickuptime, count(*) AS n, max(total) AS total
    FROM judged_lines
    WHERE verdict IN ('ok', 'bad_time')
    GROUP BY ALL
), in_topic AS (
    SELECT medallion, licenseid, pickuptime, count(*) AS n, max(total) AS total FROM raw_rides GROUP BY ALL
)
SELECT medallion, licenseid, pickuptime,
    CASE WHEN t.n IS NULL THEN 'lost' WHEN f.n IS NULL THEN 'unexpected' WHEN f.n != t.n THEN 'count'
         WHEN f.total IS DISTINCT FROM t.total THEN 'total' END AS difference,
    coalesce(f.n, 0) AS csv_lines, coalesce(t.n, 0) AS messages
FROM in_files f FULL JOIN in_topic t USING (medallion, licenseid, pickuptime)
WHERE medallion != '' AND licenseid != '' AND pickuptime != '' AND difference IS NOT NULL
