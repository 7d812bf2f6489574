SELECT dimension, member, count(*) AS products,
    coalesce(sum(total_inventory_value), 0) AS total_inventory_value
FROM (
    SELECT total_inventory_value, unnest(['stock_status', 'category']) AS dimension,
        unnest([overall_stock_status, category]) AS member
    FROM gold_inventory_health)
WHERE member IS NOT NULL
GROUP BY ALL
