-- The exact counts that approx_active_customers estimates.
SELECT day AS event_date,
    count(*) FILTER (e.event_date = day) AS events,
    count(DISTINCT customer_id) FILTER (e.event_date = day) AS active_1d,
    count(DISTINCT customer_id) FILTER (e.event_date > day - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d,
    count(DISTINCT session_id) FILTER (e.event_date = day) AS sessions_1d
FROM (SELECT DISTINCT event_date AS day FROM silver_clickstream)
JOIN silver_clickstream AS e ON e.event_date BETWEEN day - 29 AND day
GROUP BY day
