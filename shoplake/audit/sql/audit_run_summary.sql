SELECT run_id,
    count(*) FILTER (event_type = 'step_complete') AS steps_ok,
    count(*) FILTER (event_type = 'step_failed') AS steps_failed,
    count(*) FILTER (event_type = 'table_stats') AS table_stats_collected,
    coalesce(sum(row_count) FILTER (event_type = 'table_stats'), 0)::bigint AS total_rows_observed,
    round(coalesce(sum(duration_s) FILTER (event_type IN ('step_complete', 'step_failed')), 0), 2)
        AS total_step_duration_s,
    count(*) FILTER (event_type = 'quality_result') AS quality_rules_logged,
    count(*) FILTER (event_type = 'quality_result' AND status = 'FAIL') AS quality_rules_failed,
    count(*) AS total_events, min(ts)::timestamp AS first_ts, max(ts)::timestamp AS last_ts,
    CASE WHEN bool_or(event_type = 'pipeline_end')
         THEN first(status ORDER BY ts DESC, id DESC) FILTER (event_type = 'pipeline_end')
         ELSE 'unfinished' END AS final_status
FROM audit_events
GROUP BY run_id
