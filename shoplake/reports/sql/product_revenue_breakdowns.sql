SELECT dimension, member, year_month, coalesce(sum(revenue), 0) AS attributed_revenue
FROM (
    SELECT 'category', category, NULL, attributed_revenue FROM gold_product_performance
    UNION ALL
    SELECT 'margin_bucket', margin_bucket, NULL, attributed_revenue FROM gold_product_performance
    UNION ALL
    SELECT 'category_month', category, year_month, attributed_revenue
    FROM gold_product_performance WHERE year_month IS NOT NULL
) AS t(dimension, member, year_month, revenue)
WHERE member IS NOT NULL
GROUP BY ALL
