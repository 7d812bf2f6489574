SELECT line_id, try_cast(record ->> 'timestamp' AS timestamptz)::timestamp AS started_at,
    record ->> 'layer' AS layer, record ->> 'table' AS table_name, record ->> 'status' AS status,
    (record ->> 'duration_s')::double AS duration_s, record ->> 'error' AS error
FROM (SELECT line_id, try_cast(line_text AS json) AS record FROM run_log_lines)
WHERE json_type(record) = 'OBJECT'
ORDER BY line_id DESC
LIMIT 30
