SELECT product_id,
    count(*) FILTER (order_date >= DATE '2024-12-31' - 7) AS orders_7d,
    count(*) FILTER (order_date >= DATE '2024-12-31' - 30) AS orders_30d,
    count(*) AS orders_90d
FROM sold_items
WHERE order_date >= DATE '2024-12-31' - 90
GROUP BY product_id
