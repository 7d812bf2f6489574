SELECT product_id, product_name, category,
    coalesce(sum(p.attributed_revenue), 0) AS attributed_revenue
FROM gold_product_performance AS p
WHERE product_name IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
ORDER BY coalesce(sum(p.attributed_revenue), 0)::decimal(30, 9) DESC, product_id
LIMIT 10
