SELECT product_id, product_name, category, brand, times_ordered, unique_buyers,
    round(p.attributed_revenue, 2) AS attributed_revenue, estimated_units_sold,
    round(p.estimated_gross_profit, 2) AS estimated_gross_profit,
    margin_bucket, price_tier, category_revenue_rank
FROM gold_product_performance AS p
WHERE year_month = '2024-12'
ORDER BY p.attributed_revenue::decimal(30, 9) DESC NULLS LAST, product_id
LIMIT 10
