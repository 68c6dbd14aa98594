WITH taxis AS (
    SELECT medallion, count(*) AS rides, count(faulty.msg_offset) AS faulty_rides
    FROM canonical_rides LEFT JOIN (SELECT DISTINCT msg_offset FROM ride_faults) faulty USING (msg_offset)
    WHERE medallion IS NOT NULL
    GROUP BY medallion
), rates AS (
    SELECT *, faulty_rides / rides AS fault_rate, sum(faulty_rides) OVER () / sum(rides) OVER () AS fleet_rate
    FROM taxis
)
SELECT *, (fault_rate - fleet_rate) / nullif(sqrt(fleet_rate * (1 - fleet_rate) / rides), 0) AS z_score,
    (z_score > 3) IS TRUE AS is_suspect
FROM rates
