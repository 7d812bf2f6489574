SELECT customer_id, paying.*, browsing.*
FROM silver_customers AS c,
LATERAL (
    SELECT count(*) AS n_payments, count(*) FILTER (is_failed) AS n_failed_payments,
        avg(is_failed::int) AS payment_failure_rate
    FROM silver_payments AS p WHERE p.customer_id = c.customer_id) AS paying,
LATERAL (
    SELECT count(*) AS clicks_30d, count(DISTINCT session_id) AS sessions_30d,
        count(*) FILTER (is_purchase) AS purchases_30d,
        count(*) FILTER (is_add_to_cart) AS add_to_cart_30d,
        avg(session_duration_s) AS avg_session_duration_30d
    FROM silver_clickstream AS e
    WHERE e.customer_id = c.customer_id AND event_date >= DATE '2024-12-01') AS browsing
