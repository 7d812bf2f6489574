SELECT 'daily_revenue' AS table_name, count(*) AS row_count, sum(gross_revenue) AS control_total
FROM gold_daily_revenue UNION ALL
SELECT 'customer_ltv', count(*), sum(total_spend) FROM gold_customer_ltv UNION ALL
SELECT 'product_performance', count(*), sum(attributed_revenue)
FROM gold_product_performance UNION ALL
SELECT 'inventory_health', count(*), sum(total_inventory_value) FROM gold_inventory_health UNION ALL
SELECT 'fulfillment_kpis', count(*), sum(total_shipping_cost) FROM gold_fulfillment_kpis
