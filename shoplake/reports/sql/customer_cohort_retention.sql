WITH counted AS (
    SELECT customer_id, total_amount, date_trunc('month', order_date)::date AS month,
        min(date_trunc('month', order_date)::date) OVER (PARTITION BY customer_id) AS cohort_month
    FROM paid_orders
    WHERE status IN ('confirmed', 'shipped', 'delivered', 'returned')
        AND order_date <= DATE '2024-12-31'
        AND customer_id IN (SELECT customer_id FROM silver_customers)
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers,
        unnest(range(datediff('month', cohort_month, DATE '2024-12-01') + 1))::int AS months_since
    FROM counted
    GROUP BY cohort_month
), monthly AS (
    SELECT g.cohort_month, months_since, cohort_customers,
        count(DISTINCT customer_id) AS active_customers,
        count(customer_id) AS orders,
        coalesce(sum(total_amount), 0) AS spend
    FROM grid AS g
    LEFT JOIN counted AS c
        ON c.cohort_month = g.cohort_month AND datediff('month', c.cohort_month, month) = months_since
    GROUP BY ALL
)
SELECT *, active_customers / cohort_customers AS retention_rate,
    sum(spend) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_customers
        AS cumulative_spend_per_customer
FROM monthly
