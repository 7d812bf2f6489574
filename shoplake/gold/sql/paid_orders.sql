SELECT o.*, p.payment_method
FROM silver_orders AS o
JOIN silver_payments AS p ON p.order_id = o.order_id AND p.payment_status = 'success'
