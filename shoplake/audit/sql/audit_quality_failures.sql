SELECT id, run_id, table_name, rule_name, column_name, metric, threshold, message,
    ts::timestamp AS ts
FROM audit_events
WHERE event_type = 'quality_result' AND status = 'FAIL'
