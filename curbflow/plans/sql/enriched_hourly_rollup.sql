SELECT date_trunc('hour', stamped_at) AS hour_start, area, count(*) AS records, count(DISTINCT medallion) AS taxis,
    (-(74.05e0 - 0.0014e0 * (area % 250) - 0.0007e0))::FLOAT AS centre_lon,
    (41 - 0.00125e0 * trunc(area / 250) - 0.000625e0)::FLOAT AS centre_lat
FROM enriched_records
WHERE area IS NOT NULL AND stamped_at IS NOT NULL
GROUP BY hour_start, area
