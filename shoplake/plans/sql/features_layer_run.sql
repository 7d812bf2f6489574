SELECT table_name, row_count, label_column, coalesce(labels, 0)::bigint AS label_sum,
    DATE '2024-12-31' AS snapshot_date
FROM (
    SELECT 'customer_features', count(*), 'is_churned', sum(is_churned::int)
    FROM features_customer UNION ALL
    SELECT 'product_features', count(*), 'orders_30d', sum(orders_30d)
    FROM features_product UNION ALL
    SELECT 'order_risk_features', count(*), 'is_anomaly', sum(is_anomaly::int)
    FROM features_order_risk UNION ALL
    SELECT 'delivery_features', count(*), 'is_delayed', sum(is_delayed) FROM features_delivery
) AS t(table_name, row_count, label_column, labels)
