WITH cells AS (
    SELECT column_name, value, count(value) OVER (PARTITION BY column_name, value) AS frequency
    FROM string_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) - count(value) AS null_values,
    count(*) FILTER (NOT regexp_matches(value, '[^\x00-\x20]')) AS blank_values,
    count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length,
    first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
FROM cells
GROUP BY column_name
