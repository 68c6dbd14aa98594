SELECT medallion, arrived_at AS last_seen, arrived_at + INTERVAL 24 HOUR AS alert_at,
    lead(arrived_at) OVER (PARTITION BY medallion ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT medallion, arrived_at FROM taxi_rides WHERE medallion IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM taxi_rides)) > alert_at
