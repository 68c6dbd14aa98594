-- Every ride, with padded or lower-case ids in their proper spelling.
SELECT * REPLACE (
    coalesce(nullif(upper(regexp_extract(medallion, '^[ \t\xA0]*([0-9A-Fa-f]{32})[ \t\xA0]*$', 1)), ''), medallion)
        AS medallion,
    coalesce(nullif(upper(regexp_extract(licenseid, '^[ \t\xA0]*([0-9A-Fa-f]{32})[ \t\xA0]*$', 1)), ''), licenseid)
        AS licenseid
)
FROM located_rides
