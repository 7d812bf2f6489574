SELECT id, run_id, event_type, layer, table_name, status, duration_s, ts::timestamp AS ts,
    row_number() OVER (ORDER BY ts DESC, id DESC) AS history_no,
    row_number() OVER (PARTITION BY run_id ORDER BY ts, id) AS step_no
FROM audit_events
