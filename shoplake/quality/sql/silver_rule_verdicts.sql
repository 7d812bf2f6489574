SELECT * FROM quality_gate_verdicts
UNION ALL
SELECT table_name, 'range_check', column_name, status, metric, threshold FROM quality_range_checks
UNION ALL
SELECT table_name, 'referential_check', column_name, status, metric, threshold
FROM quality_referential_checks
