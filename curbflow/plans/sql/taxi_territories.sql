WITH records AS (
    SELECT object ->> 'medallion' AS medallion, try_cast(object ->> 'Area' AS INT) AS area,
        -(74.05::DOUBLE - 0.0014::DOUBLE * (area % 250) - 0.0007::DOUBLE) AS lon,
        41 - 0.00125::DOUBLE * (area // 250) - 0.000625::DOUBLE AS lat
    FROM (SELECT DISTINCT msg_offset, try_cast(payload AS JSON) AS object FROM enriched_messages)
    WHERE json_type(object, 'medallion') = 'VARCHAR' AND medallion != ''
        AND json_type(object, 'Area') IN ('BIGINT', 'UBIGINT') AND area BETWEEN 0 AND 99999
)
SELECT medallion, count(*) AS records, count(DISTINCT area) AS areas,
    first(area ORDER BY in_area DESC, area) AS top_area, max(in_area) / count(*) AS top_share,
    avg(lon) AS centre_lon, avg(lat) AS centre_lat,
    sqrt(var_pop(lon) * 84300 ** 2 + var_pop(lat) * 111000 ** 2) AS radius_metres
FROM (SELECT *, count(*) OVER (PARTITION BY medallion, area) AS in_area FROM records)
GROUP BY medallion
