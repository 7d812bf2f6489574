SELECT table_name, rows_in, rows_out, rows_in - rows_out AS rows_dropped,
    rows_out - dated AS null_created_at
FROM (
    SELECT 'customers_clean', (SELECT count(*) FROM raw_customers), count(*), count(created_at)
    FROM silver_customers UNION ALL
    SELECT 'products_clean', (SELECT count(*) FROM raw_products), count(*), count(created_at)
    FROM silver_products UNION ALL
    SELECT 'orders_enriched', (SELECT count(*) FROM raw_orders), count(*), count(created_at)
    FROM silver_orders UNION ALL
    SELECT 'payments_validated', (SELECT count(*) FROM raw_payments), count(*), count(created_at)
    FROM silver_payments UNION ALL
    SELECT 'inventory_clean', (SELECT count(*) FROM raw_inventory), count(*), count(created_at)
    FROM silver_inventory UNION ALL
    SELECT 'clickstream_sessions', (SELECT count(*) FROM raw_clickstream), count(*),
        count(created_at)
    FROM silver_clickstream UNION ALL
    SELECT 'shipments_enriched', (SELECT count(*) FROM raw_shipments), count(*), count(created_at)
    FROM silver_shipments
) AS t(table_name, rows_in, rows_out, dated)
