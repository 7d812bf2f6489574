SELECT customer_id,
    count(*) AS total_orders, sum(total_amount) AS total_spend,
    avg(total_amount) AS avg_order_value,
    max(order_date) AS last_order_date, min(order_date) AS first_order_date,
    stddev_samp(total_amount) AS stddev_order_value,
    count(*) FILTER (is_anomaly) AS n_anomalous_orders,
    count(*) FILTER (days_since_order <= 7) AS orders_7d,
    sum(total_amount) FILTER (days_since_order <= 7) AS spend_7d,
    avg(total_amount) FILTER (days_since_order <= 7) AS avg_order_7d,
    count(*) FILTER (days_since_order <= 30) AS orders_30d,
    sum(total_amount) FILTER (days_since_order <= 30) AS spend_30d,
    avg(total_amount) FILTER (days_since_order <= 30) AS avg_order_30d,
    count(*) FILTER (days_since_order <= 90) AS orders_90d,
    sum(total_amount) FILTER (days_since_order <= 90) AS spend_90d,
    avg(total_amount) FILTER (days_since_order <= 90) AS avg_order_90d,
    count(*) FILTER (days_since_order <= 180) AS orders_180d,
    sum(total_amount) FILTER (days_since_order <= 180) AS spend_180d,
    avg(total_amount) FILTER (days_since_order <= 180) AS avg_order_180d
FROM paid_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
