SELECT order_id, customer_id, order_date, total_amount,
    row_number() OVER earlier AS order_seq,
    lag(order_id) OVER earlier AS prev_order_id,
    lag(total_amount) OVER earlier AS prev_total_amount,
    (order_date - lag(order_date) OVER earlier)::int AS days_since_prev_order,
    total_amount - prev_total_amount AS amount_change
FROM silver_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW earlier AS (PARTITION BY customer_id ORDER BY order_date, order_id)
