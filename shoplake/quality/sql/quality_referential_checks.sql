WITH links(table_name, column_name, parent_table) AS (VALUES
    ('orders_enriched', 'customer_id', 'customers_clean'),
    ('payments_validated', 'customer_id', 'customers_clean'),
    ('shipments_enriched', 'customer_id', 'customers_clean'),
    ('clickstream_sessions', 'customer_id', 'customers_clean'),
    ('payments_validated', 'order_id', 'orders_enriched'),
    ('shipments_enriched', 'order_id', 'orders_enriched'),
    ('inventory_clean', 'product_id', 'products_clean'),
    ('clickstream_sessions', 'product_id', 'products_clean'),
    ('orders_enriched', 'product_ids', 'products_clean')),
uses(table_name, column_name, value) AS (
    SELECT 'orders_enriched', 'customer_id', customer_id FROM silver_orders UNION ALL
    SELECT 'payments_validated', 'customer_id', customer_id FROM silver_payments UNION ALL
    SELECT 'shipments_enriched', 'customer_id', customer_id FROM silver_shipments UNION ALL
    SELECT 'clickstream_sessions', 'customer_id', customer_id FROM silver_clickstream UNION ALL
    SELECT 'payments_validated', 'order_id', order_id FROM silver_payments UNION ALL
    SELECT 'shipments_enriched', 'order_id', order_id FROM silver_shipments UNION ALL
    SELECT 'inventory_clean', 'product_id', product_id FROM silver_inventory UNION ALL
    SELECT 'clickstream_sessions', 'product_id', product_id FROM silver_clickstream UNION ALL
    SELECT 'orders_enriched', 'product_ids', unnest(string_split(product_ids, '|'))
    FROM silver_orders),
ids(parent, id) AS (
    SELECT 'customers_clean', customer_id FROM silver_customers UNION ALL
    SELECT 'orders_enriched', order_id FROM silver_orders UNION ALL
    SELECT 'products_clean', product_id FROM silver_products)
SELECT table_name, column_name, parent_table,
    count(value) AS checked_values,
    count(value) FILTER (id IS NULL) AS orphan_values,
    count(DISTINCT value) FILTER (id IS NULL) AS distinct_orphans,
    round(orphan_values / greatest(checked_values, 1) * 100, 4) AS metric,
    1::double AS threshold,
    if(orphan_values * 100 < greatest(checked_values, 1), 'PASS', 'FAIL') AS status
FROM links
LEFT JOIN uses USING (table_name, column_name)
LEFT JOIN ids ON parent = parent_table AND id = value
GROUP BY table_name, column_name, parent_table
