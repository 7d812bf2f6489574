SELECT product_id, product_name, category, overall_stock_status, total_qty_available,
    total_qty_on_hand, warehouses_needing_reorder, total_inventory_value,
    count(*) OVER () AS total_alerts
FROM gold_inventory_health
WHERE overall_stock_status IN ('out_of_stock', 'low_stock')
ORDER BY overall_stock_status = 'low_stock', total_qty_available, product_id NULLS LAST
LIMIT 30
