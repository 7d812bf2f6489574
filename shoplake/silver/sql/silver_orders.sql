SELECT o.*,
    hour(order_timestamp)::int AS order_hour,
    (dayofweek(order_date) + 1)::int AS order_dow,
    month(order_date)::int AS order_month,
    dayname(order_date) IN ('Saturday', 'Sunday') AS is_weekend,
    (DATE '2024-12-31' - order_date)::int AS days_since_order,
    c.segment AS customer_segment,
    c.state AS customer_state
FROM (
    SELECT * REPLACE (
        try_cast(order_date AS date) AS order_date,
        try_cast(trim(order_timestamp) AS timestamptz)::timestamp AS order_timestamp,
        CASE WHEN lower(status) IN
                 ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned')
             THEN lower(status) ELSE 'unknown' END AS status,
        try_cast(num_items AS int) AS num_items,
        try_cast(subtotal AS double) AS subtotal,
        try_cast(discount_amount AS double) AS discount_amount,
        try_cast(tax_amount AS double) AS tax_amount,
        CASE WHEN try_cast(total_amount AS double) > 0
             THEN try_cast(total_amount AS double) END AS total_amount,
        try_cast(trim(is_anomaly) AS boolean) AS is_anomaly,
        try_cast(trim(created_at) AS timestamptz)::timestamp AS created_at,
        try_cast(trim(updated_at) AS timestamptz)::timestamp AS updated_at)
    FROM raw_orders AS r
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY try_cast(trim(r.updated_at) AS timestamptz) DESC,
                 r.customer_id DESC, r.order_date DESC, r.order_timestamp DESC, r.status DESC,
                 r.channel DESC, r.num_items DESC, r.product_ids DESC, r.subtotal DESC,
                 r.discount_amount DESC, r.tax_amount DESC, r.total_amount DESC, r.currency DESC,
                 r.promo_code DESC, r.is_anomaly DESC, r.created_at DESC, r.updated_at DESC)) AS o
LEFT JOIN silver_customers AS c ON c.customer_id = o.customer_id
