SELECT customer_id, full_name, email, segment, state, total_orders,
    round(c.total_spend, 2) AS total_spend, round(c.avg_order_value, 2) AS avg_order_value,
    ltv_tier, days_since_last_order, round(c.orders_per_month, 3) AS orders_per_month,
    is_churned, customer_tenure_days
FROM gold_customer_ltv AS c
WHERE total_orders > 0
ORDER BY c.total_spend DESC, customer_id
LIMIT 20
