SELECT channel, count(DISTINCT order_date) AS active_days,
    sum(total_orders)::bigint AS total_orders, round(sum(gross_revenue), 2) AS total_revenue,
    round(avg(avg_order_value), 2) AS avg_order_value,
    round(sum(total_discounts), 2) AS total_discounts,
    round(avg(discount_rate_pct), 2) AS avg_discount_pct
FROM gold_daily_revenue
WHERE order_date >= DATE '2024-10-02'
GROUP BY ALL
