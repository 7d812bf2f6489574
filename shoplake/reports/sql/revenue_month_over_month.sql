SELECT * EXCLUDE (prev_orders),
    round((gross_revenue / nullif(prev_revenue, 0) - 1) * 100, 2) AS revenue_growth_pct,
    round((total_orders / nullif(prev_orders, 0) - 1) * 100, 2) AS order_growth_pct
FROM (
    SELECT *, lag(gross_revenue) OVER by_month AS prev_revenue,
        lag(total_orders) OVER by_month AS prev_orders
    FROM (
        SELECT strftime(order_date, '%Y-%m') AS year_month,
            round(sum(gross_revenue), 2) AS gross_revenue, sum(total_orders)::bigint AS total_orders
        FROM gold_daily_revenue GROUP BY ALL)
    WINDOW by_month AS (ORDER BY year_month NULLS FIRST))
