SELECT customer_id, avg(total_amount) AS cust_avg_order,
    stddev_samp(total_amount) AS cust_stddev_order, count(*) AS cust_total_orders
FROM silver_orders
WHERE status <> 'cancelled' AND customer_id IS NOT NULL
GROUP BY customer_id
