SELECT table_name, column_name,
    CASE counted.type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
         ELSE lower(counted.type) END AS data_type,
    row_count, row_count - counted.filled AS null_count,
    round(null_count / nullif(row_count, 0) * 100, 1) AS null_pct
FROM (
    SELECT 'daily_revenue' AS table_name, count(*) AS row_count,
        {type: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
    FROM gold_daily_revenue
    UNION ALL BY NAME
    SELECT 'customer_ltv' AS table_name, count(*) AS row_count,
        {type: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
    FROM gold_customer_ltv
    UNION ALL BY NAME
    SELECT 'product_performance' AS table_name, count(*) AS row_count,
        {type: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
    FROM gold_product_performance
    UNION ALL BY NAME
    SELECT 'inventory_health' AS table_name, count(*) AS row_count,
        {type: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
    FROM gold_inventory_health
    UNION ALL BY NAME
    SELECT 'fulfillment_kpis' AS table_name, count(*) AS row_count,
        {type: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
    FROM gold_fulfillment_kpis
) UNPIVOT (counted FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
