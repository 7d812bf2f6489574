SELECT product_id, product_name, category, overall_stock_status, total_qty_available,
    total_qty_on_hand, warehouses_needing_reorder, num_warehouses,
    round(total_inventory_value, 2) AS total_inventory_value,
    round(avg_days_since_restock, 1) AS avg_days_since_restock
FROM gold_inventory_health
WHERE is_active AND overall_stock_status IN ('out_of_stock', 'low_stock')
