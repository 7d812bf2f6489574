SELECT run_id, layer, table_name, min(ts)::timestamp AS started_at,
    CASE WHEN 'step_failed' IN list(event_type) THEN 'failed'
         WHEN 'step_complete' IN list(event_type) THEN 'success'
         ELSE 'unfinished' END AS status,
    max(duration_s) FILTER (event_type IN ('step_complete', 'step_failed')) AS duration_s,
    max(row_count) FILTER (event_type = 'table_stats') AS row_count
FROM audit_events
WHERE event_type IN ('step_start', 'step_complete', 'step_failed', 'table_stats')
GROUP BY run_id, layer, table_name
