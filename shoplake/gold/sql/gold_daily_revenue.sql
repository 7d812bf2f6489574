SELECT order_date, channel, customer_segment, payment_method, is_weekend,
    count(*) AS total_orders,
    sum(total_amount) AS gross_revenue,
    sum(discount_amount) AS total_discounts,
    sum(tax_amount) AS total_tax,
    sum(total_amount - discount_amount) AS net_revenue,
    avg(total_amount) AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers,
    sum(num_items)::bigint AS total_items_sold,
    sum(is_anomaly::int)::bigint AS anomalous_orders,
    CASE WHEN unique_customers = 0 THEN 0
         ELSE gross_revenue / unique_customers END AS revenue_per_customer,
    CASE WHEN gross_revenue IS NULL THEN 0
         ELSE round(total_discounts / gross_revenue * 100, 2) END AS discount_rate_pct
FROM paid_orders
WHERE status IN ('confirmed', 'shipped', 'delivered')
GROUP BY order_date, channel, customer_segment, payment_method, is_weekend
