-- Casting to nine decimals removes floating-point noise before truncating and ranking.
SELECT m.*, product_name, category, sub_category, brand, unit_price, unit_cost, margin_pct,
    margin_bucket, price_tier, is_active,
    CASE WHEN unit_price > 0 THEN trunc((attributed_revenue / unit_price)::decimal(30, 9))
         ELSE 0 END::bigint AS estimated_units_sold,
    estimated_units_sold * unit_cost AS estimated_cogs,
    attributed_revenue - estimated_cogs AS estimated_gross_profit,
    rank() OVER (
        PARTITION BY category, year_month
        ORDER BY attributed_revenue::decimal(30, 9) DESC NULLS LAST)::int AS category_revenue_rank
FROM (
    SELECT product_id, strftime(order_date, '%Y-%m') AS year_month,
        count(*) AS times_ordered, count(DISTINCT customer_id) AS unique_buyers,
        sum(total_amount) AS attributed_revenue, avg(total_amount) AS avg_basket_value
    FROM sold_items GROUP BY ALL) AS m
LEFT JOIN silver_products AS p ON p.product_id = m.product_id
