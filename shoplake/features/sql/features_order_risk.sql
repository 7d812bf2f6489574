SELECT o.order_id, payment_id, o.customer_id, order_date,
    coalesce(o.total_amount, 0) AS total_amount,
    coalesce(num_items, 0) AS num_items,
    coalesce(o.discount_amount, 0) AS discount_amount,
    coalesce(tax_amount, 0) AS tax_amount,
    coalesce(o.subtotal, 0) AS subtotal,
    coalesce(payment_lag_minutes, 0) AS payment_lag_minutes,
    coalesce(CASE WHEN b.cust_stddev_order > 1e-9
                  THEN (o.total_amount - b.cust_avg_order) / b.cust_stddev_order END, 0)
        AS amount_z_score,
    coalesce(b.cust_avg_order, 0) AS cust_avg_order,
    coalesce(b.cust_stddev_order, 0) AS cust_stddev_order,
    coalesce(b.cust_total_orders, 0) AS cust_total_orders,
    coalesce(c.customer_tenure_days, 0) AS customer_tenure_days,
    coalesce(o.order_hour, 0) AS order_hour,
    coalesce(order_dow, 0) AS order_dow,
    is_weekend,
    ((b.cust_total_orders = 1) IS TRUE)::int AS is_first_order,
    ((o.order_hour BETWEEN 0 AND 5) IS TRUE)::int AS is_night_order,
    (promo_code IS NOT NULL)::int AS has_promo,
    ((o.discount_amount / nullif(o.subtotal, 0) > 0.30) IS TRUE)::int AS high_discount,
    is_failed,
    coalesce(list_position(['web', 'mobile_app', 'in_store'], channel) - 1, 3) AS channel_encoded,
    coalesce(
        list_position(['credit_card', 'debit_card', 'paypal', 'apple_pay'], payment_method) - 1, 4)
        AS payment_method_encoded,
    coalesce(c.segment_encoded, 0) AS segment_encoded,
    is_anomaly
FROM silver_orders AS o
LEFT JOIN silver_payments AS p ON p.order_id = o.order_id
LEFT JOIN customer_order_baseline AS b ON b.customer_id = o.customer_id
LEFT JOIN features_customer AS c ON c.customer_id = o.customer_id
