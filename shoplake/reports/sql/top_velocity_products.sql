SELECT product_id, product_name, category, orders_7d, orders_30d, orders_90d,
    velocity_trend_30_90, days_of_supply
FROM features_product
ORDER BY orders_30d DESC, product_id
LIMIT 20
