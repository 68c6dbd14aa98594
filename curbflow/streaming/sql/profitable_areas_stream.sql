WITH quarters AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, dropoff_at) AS quarter FROM located_rides WHERE dropoff_at IS NOT NULL
), profits AS (
    SELECT quarter + INTERVAL 15 MINUTE AS window_end, pickup_cell AS cell,
        list_sort(list(fare_amount::DOUBLE + tip_amount::DOUBLE))[(count(*) + 1) // 2] AS median_profit
    FROM quarters
    WHERE isfinite(fare_amount) AND isfinite(tip_amount) AND fare_amount >= 0 AND tip_amount >= 0
    GROUP BY ALL
), waiting AS (
    SELECT quarter + to_minutes(ahead) AS window_end, dropoff_cell AS cell
    FROM (SELECT *, unnest([15, 30]) AS ahead FROM quarters WHERE medallion IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY window_end, medallion ORDER BY dropoff_at DESC, msg_offset DESC) = 1
)
SELECT window_end, cell, median_profit, count(*) AS empty_taxis, median_profit / count(*) AS profitability
FROM profits JOIN waiting USING (window_end, cell)
GROUP BY window_end, cell, median_profit
