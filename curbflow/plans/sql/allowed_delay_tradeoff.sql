WITH disorder AS (
    SELECT max(dropoff_s) OVER (ORDER BY msg_offset) - dropoff_s AS seconds_behind
    FROM located_rides
    WHERE dropoff_s IS NOT NULL
)
SELECT delay_secs, count(*) FILTER (seconds_behind > delay_secs) AS late_rides, late_rides / count(*) AS late_share
FROM (SELECT *, unnest([0, 5, 30, 60, 300, 900, 3600, 21600, 86400, 604800]) AS delay_secs FROM disorder)
GROUP BY delay_secs
