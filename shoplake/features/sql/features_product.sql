SELECT *,
    CASE WHEN orders_90d = 0 THEN 0 ELSE orders_30d / (orders_90d / 3) END AS velocity_trend_30_90,
    orders_30d / 30 AS daily_sales_rate_30d,
    CASE WHEN orders_30d = 0 THEN 999
         ELSE total_available / daily_sales_rate_30d END AS days_of_supply,
    (is_active IS TRUE)::int AS is_active_int,
    CASE margin_bucket WHEN 'high' THEN 2 WHEN 'medium' THEN 1 ELSE 0 END AS margin_bucket_encoded
FROM (
    SELECT product_id, product_name, category, sub_category, brand,
        coalesce(unit_price, 0) AS unit_price,
        coalesce(COLUMNS(['unit_cost', 'margin_pct', 'weight_kg']), 0) AS "\0",
        is_active, margin_bucket, price_tier,
        coalesce(COLUMNS(velocity.* EXCLUDE (product_id)), 0) AS "\0",
        coalesce(COLUMNS(stock.* EXCLUDE (product_id)), 0) AS "\0"
    FROM silver_products
    LEFT JOIN product_sales_velocity AS velocity USING (product_id)
    LEFT JOIN (
        SELECT product_id, sum(quantity_available)::bigint AS total_available,
            sum(quantity_on_hand)::bigint AS total_on_hand,
            count(DISTINCT warehouse_id) AS num_warehouses,
            avg(days_since_restock) AS avg_days_since_restock,
            count(*) FILTER (needs_reorder) AS n_reorder_flags
        FROM silver_inventory GROUP BY product_id) AS stock USING (product_id))
