-- Each offset of the enriched topic once, typed.
SELECT msg_offset,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
         WHEN json_exists(doc, '$.Area') THEN 'three_field' ELSE 'two_field' END AS form,
    doc ->> '$.medallion' AS medallion,
    CASE WHEN regexp_full_match(doc ->> '$.TimeStamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,3})?Z')
        THEN try_cast(rtrim(doc ->> '$.TimeStamp', 'Z') AS TIMESTAMP) END AS stamped_at,
    try_cast(regexp_extract((doc -> '$.Area')::VARCHAR, '^-?\d+$') AS INT) AS area
FROM (SELECT DISTINCT msg_offset, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM enriched_messages)
