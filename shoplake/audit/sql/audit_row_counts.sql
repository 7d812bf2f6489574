SELECT id, run_id, layer, table_name, row_count, ts::timestamp AS ts,
    sum(row_count) OVER (PARTITION BY run_id, layer)::bigint AS layer_row_count
FROM audit_events
WHERE event_type = 'table_stats'
