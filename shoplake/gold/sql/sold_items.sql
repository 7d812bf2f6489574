SELECT order_id, unnest(string_split(product_ids, '|')) AS product_id, customer_id, order_date, total_amount
FROM silver_orders
WHERE status IN ('confirmed', 'shipped', 'delivered')
