SELECT table_name, column_name,
    CASE counted.type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
         ELSE lower(counted.type) END AS data_type,
    row_count, row_count - counted.filled AS null_count,
    round(null_count / nullif(row_count, 0) * 100, 1) AS null_pct
FROM (
    SELECT 'customer_features' AS table_name, count(*) AS row_count,
        {type: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
    FROM features_customer
    UNION ALL BY NAME
    SELECT 'product_features' AS table_name, count(*) AS row_count,
        {type: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
    FROM features_product
    UNION ALL BY NAME
    SELECT 'order_risk_features' AS table_name, count(*) AS row_count,
        {type: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
    FROM features_order_risk
    UNION ALL BY NAME
    SELECT 'delivery_features' AS table_name, count(*) AS row_count,
        {type: typeof(min(COLUMNS(*))), filled: count(COLUMNS(*))} AS "\0"
    FROM features_delivery
) UNPIVOT (counted FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
