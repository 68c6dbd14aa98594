WITH labelled AS (
    SELECT *, coalesce(strftime(dropoff_at, '%Y-%m-%d'), 'UNKNOWN') AS day,
        translate(trim(payment_type, ' '), 'cshrd', 'CSHRD') AS code, if(code IN ('CSH', 'CRD'), code, 'OTHER') AS kind,
        if(dropoff_cell IS NULL, 'OUTSIDE', 'CITY') AS region
    FROM located_rides
)
SELECT coalesce(day, 'ALL') AS ride_date, coalesce(kind, 'ALL') AS payment, coalesce(region, 'ALL') AS dropoff_region,
    count(*) AS rides, count(DISTINCT medallion) AS taxis, sum(finite_total) AS sum_total,
    sum(tip_amount::DOUBLE) FILTER (isfinite(tip_amount)) AS sum_tips
FROM labelled
GROUP BY CUBE (day, kind, region)
HAVING count(*) > 0
