WITH pauses AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (
        PARTITION BY customer_id ORDER BY event_timestamp) > INTERVAL 30 MINUTE AS after_pause
    FROM silver_clickstream
    WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY customer_id ORDER BY event_timestamp) AS session_no
    FROM pauses)
SELECT customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    epoch(session_end - session_start) AS duration_s, count(*) AS events,
    count(*) FILTER (is_add_to_cart) AS add_to_carts, count(*) FILTER (is_purchase) AS purchases
FROM numbered
GROUP BY customer_id, session_no
