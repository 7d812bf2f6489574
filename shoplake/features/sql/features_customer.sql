SELECT customer_id, coalesce(age, 0) AS age, segment, gender, preferred_channel,
    coalesce(c.customer_tenure_days, 0) AS customer_tenure_days, is_churned, signup_date,
    coalesce(COLUMNS(['total_orders', 'total_spend', 'avg_order_value']), 0) AS "\0",
    last_order_date, first_order_date,
    coalesce(COLUMNS('^(stddev_order_value|n_.*|payment_failure_rate|.*_\d+d)$'), 0) AS "\0",
    coalesce(DATE '2024-12-31' - last_order_date, 0)::int AS days_since_last_order,
    CASE WHEN c.customer_tenure_days > 0
         THEN coalesce(h.total_orders, 0) / (c.customer_tenure_days / 30)
         ELSE 0 END AS order_frequency_per_month,
    coalesce(list_position(['bronze', 'silver', 'gold', 'platinum'], segment), 0) - 1
        AS segment_encoded,
    coalesce(list_position(['M', 'F', 'Other'], gender), 0) - 1 AS gender_encoded,
    coalesce(list_position(['none', 'sms', 'email', 'app'], preferred_channel), 0) - 1
        AS channel_encoded
FROM silver_customers AS c
LEFT JOIN customer_order_history AS h USING (customer_id)
LEFT JOIN customer_activity_stats USING (customer_id)
