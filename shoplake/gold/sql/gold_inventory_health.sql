SELECT i.product_id, product_name, category, unit_price, p.unit_cost, is_active,
    sum(quantity_on_hand)::bigint AS total_qty_on_hand,
    sum(quantity_available)::bigint AS total_qty_available,
    sum(quantity_reserved)::bigint AS total_qty_reserved,
    count(DISTINCT warehouse_id) AS num_warehouses,
    sum(needs_reorder::int)::bigint AS warehouses_needing_reorder,
    avg(days_since_restock) AS avg_days_since_restock,
    sum(quantity_on_hand * p.unit_cost) AS total_inventory_value,
    CASE WHEN total_qty_available = 0 THEN 'out_of_stock'
         WHEN warehouses_needing_reorder > 0 THEN 'low_stock'
         ELSE 'healthy' END AS overall_stock_status
FROM silver_inventory AS i
LEFT JOIN silver_products AS p ON p.product_id = i.product_id
GROUP BY i.product_id, product_name, category, unit_price, p.unit_cost, is_active
