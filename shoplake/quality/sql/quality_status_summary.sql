SELECT CASE WHEN table_name IS NOT NULL THEN 'table' WHEN rule_name IS NOT NULL THEN 'rule'
            ELSE 'all' END AS dimension,
    coalesce(table_name, rule_name, 'all') AS member,
    count(*) AS total_rules,
    count(*) FILTER (status = 'PASS') AS passed,
    count(*) FILTER (status = 'WARN') AS warned,
    count(*) FILTER (status = 'FAIL') AS failed,
    passed / total_rules * 100 AS pass_rate_pct,
    CASE WHEN failed > 0 THEN 'FAIL' WHEN warned > 0 THEN 'WARN' ELSE 'PASS' END AS verdict
FROM silver_rule_verdicts
GROUP BY GROUPING SETS ((), (table_name), (rule_name))
