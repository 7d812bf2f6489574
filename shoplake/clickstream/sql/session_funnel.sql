WITH visits AS (
    SELECT first(event_date ORDER BY event_timestamp, event_id) AS session_date,
        first(device_category ORDER BY event_timestamp, event_id) AS device_category,
        string_agg(
            CASE event_type WHEN 'product_view' THEN 'v' WHEN 'add_to_cart' THEN 'a'
                 WHEN 'checkout_start' THEN 'c' WHEN 'purchase' THEN 'p' ELSE '.' END,
            '' ORDER BY event_timestamp, event_id) AS steps
    FROM silver_clickstream
    WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY session_id)
SELECT session_date, device_category, count(*) AS sessions,
    count(*) FILTER (steps LIKE '%v%') AS viewed,
    count(*) FILTER (steps LIKE '%v%a%') AS carted,
    count(*) FILTER (steps LIKE '%v%a%c%') AS checked_out,
    count(*) FILTER (steps LIKE '%v%a%c%p%') AS purchased,
    purchased / sessions AS conversion_rate
FROM visits
GROUP BY session_date, device_category
