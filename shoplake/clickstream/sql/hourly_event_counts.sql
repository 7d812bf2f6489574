SELECT window_start, window_end, event_type,
    count(*) FILTER (is_late IS NOT TRUE) AS events, count(*) FILTER (is_late) AS late_events
FROM (
    SELECT event_type, date_trunc('hour', event_timestamp) AS window_start,
        window_start + INTERVAL 1 HOUR AS window_end,
        created_at > window_end + INTERVAL 10 MINUTE AS is_late
    FROM silver_clickstream WHERE event_timestamp IS NOT NULL)
GROUP BY ALL
