SELECT c.customer_id, full_name, email, segment, state, signup_date, customer_tenure_days,
    is_churned, churn_date, preferred_channel, age, gender,
    coalesce(n, 0) AS total_orders,
    coalesce(spend, 0) AS total_spend,
    avg_order_value, first_order_date, last_order_date, active_days,
    coalesce(anomalies, 0) AS anomalous_orders,
    CASE WHEN spend >= 5000 THEN 'top' WHEN spend >= 1000 THEN 'high'
         WHEN spend >= 200 THEN 'medium' WHEN spend > 0 THEN 'low'
         ELSE 'no_purchase' END AS ltv_tier,
    (DATE '2024-12-31' - last_order_date)::int AS days_since_last_order,
    CASE WHEN customer_tenure_days > 0
         THEN total_orders / (customer_tenure_days / 30) END AS orders_per_month
FROM silver_customers AS c
LEFT JOIN (
    SELECT customer_id, count(*) AS n, sum(total_amount) AS spend,
        avg(total_amount) AS avg_order_value,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        count(DISTINCT order_date) AS active_days,
        count(*) FILTER (is_anomaly) AS anomalies
    FROM paid_orders
    WHERE status IN ('confirmed', 'shipped', 'delivered', 'returned')
    GROUP BY customer_id) AS o ON o.customer_id = c.customer_id
