SELECT order_id, status AS order_status, total_amount,
    count(payment_id) AS n_payments,
    count(*) FILTER (payment_status = 'success') AS n_success,
    sum(amount) FILTER (payment_status = 'success') AS paid_amount,
    CASE WHEN count(o.order_id) = 0 THEN 'no_order'
         WHEN n_success = 0 THEN 'unpaid'
         WHEN n_success > 1 THEN 'paid_repeatedly'
         WHEN total_amount - paid_amount IS NULL THEN 'amount_unknown'
         WHEN abs(total_amount - paid_amount) > 0.005 THEN 'amount_differs'
         ELSE 'matched' END AS finding
FROM silver_orders AS o FULL JOIN silver_payments USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id, status, total_amount
