-- The summary of the quality report without its clock time.
SELECT table_name, rule_name, status, count(*) AS n_checks, round(avg(metric), 4) AS avg_metric
FROM quality_gate_verdicts
GROUP BY ALL
