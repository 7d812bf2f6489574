SELECT is_weekend, count(DISTINCT order_date) AS days, sum(total_orders)::bigint AS total_orders,
    round(sum(gross_revenue), 2) AS total_revenue,
    round(avg(avg_order_value), 2) AS avg_order_value,
    round(avg(discount_rate_pct), 2) AS avg_discount_pct
FROM gold_daily_revenue
GROUP BY ALL
