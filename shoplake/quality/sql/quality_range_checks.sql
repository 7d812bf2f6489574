WITH ranges(table_name, column_name, low, high) AS (VALUES
    ('customers_clean', 'age', 18, 75),
    ('products_clean', 'unit_cost', 2, 800),
    ('products_clean', 'weight_kg', 0.1, 20),
    ('orders_enriched', 'num_items', 1, 6),
    ('orders_enriched', 'subtotal', 10, 15000),
    ('inventory_clean', 'quantity_on_hand', 0, 500),
    ('clickstream_sessions', 'session_duration_s', 5, 1800),
    ('shipments_enriched', 'weight_kg', 0.1, 30),
    ('shipments_enriched', 'shipping_cost', 3.99, 49.99)),
cells(cell_table, cell_column, value) AS (
    SELECT 'customers_clean', 'age', age FROM silver_customers UNION ALL
    SELECT 'products_clean', 'unit_cost', unit_cost FROM silver_products UNION ALL
    SELECT 'products_clean', 'weight_kg', weight_kg FROM silver_products UNION ALL
    SELECT 'orders_enriched', 'num_items', num_items FROM silver_orders UNION ALL
    SELECT 'orders_enriched', 'subtotal', subtotal FROM silver_orders UNION ALL
    SELECT 'inventory_clean', 'quantity_on_hand', quantity_on_hand FROM silver_inventory UNION ALL
    SELECT 'clickstream_sessions', 'session_duration_s', session_duration_s
    FROM silver_clickstream UNION ALL
    SELECT 'shipments_enriched', 'weight_kg', weight_kg FROM silver_shipments UNION ALL
    SELECT 'shipments_enriched', 'shipping_cost', shipping_cost FROM silver_shipments)
SELECT table_name, column_name, low::double AS min_value, high::double AS max_value,
    count(cell_table) AS total_rows,
    count(*) FILTER (value < low::double OR value > high::double) AS bad_rows,
    round(bad_rows / greatest(total_rows, 1) * 100, 4) AS metric,
    1::double AS threshold,
    if(bad_rows * 100 < greatest(total_rows, 1), 'PASS', 'WARN') AS status
FROM ranges LEFT JOIN cells ON cell_table = table_name AND cell_column = column_name
GROUP BY table_name, column_name, low, high
