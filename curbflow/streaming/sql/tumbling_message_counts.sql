SELECT time_bucket(INTERVAL 5 SECOND, arrived_at) AS window_start,
    time_bucket(INTERVAL 5 SECOND, arrived_at) + INTERVAL 5 SECOND AS window_end,
    count(*) AS messages, count(*) FILTER (regexp_matches(payload, '[^\x00-\x20]')) AS non_blank
FROM raw_messages
GROUP BY ALL
