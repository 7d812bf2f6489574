SELECT id, run_id, layer, table_name, error_type, error_message, ts::timestamp AS ts
FROM audit_events
WHERE event_type = 'step_failed'
