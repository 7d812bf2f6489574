SELECT snapshot_date, customer_id,
    count(*) AS total_orders,
    coalesce(sum(total_amount), 0) AS total_spend,
    (snapshot_date - max(order_date))::int AS days_since_last_order,
    count(*) FILTER (order_date >= snapshot_date - 7) AS orders_7d,
    coalesce(sum(total_amount) FILTER (order_date >= snapshot_date - 7), 0) AS spend_7d,
    count(*) FILTER (order_date >= snapshot_date - 30) AS orders_30d,
    coalesce(sum(total_amount) FILTER (order_date >= snapshot_date - 30), 0) AS spend_30d,
    count(*) FILTER (order_date >= snapshot_date - 90) AS orders_90d,
    coalesce(sum(total_amount) FILTER (order_date >= snapshot_date - 90), 0) AS spend_90d,
    count(*) FILTER (order_date >= snapshot_date - 180) AS orders_180d,
    coalesce(sum(total_amount) FILTER (order_date >= snapshot_date - 180), 0) AS spend_180d
FROM paid_orders
JOIN (SELECT last_day(make_date(2024, month, 1)) AS snapshot_date FROM range(1, 13) AS t(month))
    ON order_date <= snapshot_date
WHERE customer_id IS NOT NULL
GROUP BY snapshot_date, customer_id
