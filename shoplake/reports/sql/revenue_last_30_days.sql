SELECT order_date, sum(gross_revenue) AS daily_gross_revenue, sum(net_revenue) AS daily_net_revenue,
    sum(total_orders)::bigint AS daily_orders, round(avg(avg_order_value), 2) AS avg_order_value,
    sum(unique_customers)::bigint AS daily_active_customers,
    round(avg(discount_rate_pct), 2) AS avg_discount_rate_pct
FROM gold_daily_revenue
WHERE order_date >= DATE '2024-12-01'
GROUP BY ALL
