SELECT *,
    event_timestamp::date AS event_date,
    hour(event_timestamp)::int AS event_hour,
    event_type = 'purchase' AS is_purchase,
    event_type = 'add_to_cart' AS is_add_to_cart,
    CASE WHEN device_type IN ('mobile', 'tablet') THEN 'mobile' ELSE 'desktop' END
        AS device_category
FROM (
    SELECT DISTINCT ON (event_id) * REPLACE (
        try_cast(session_duration_s AS int) AS session_duration_s,
        try_cast(trim(event_timestamp) AS timestamptz)::timestamp AS event_timestamp,
        try_cast(trim(created_at) AS timestamptz)::timestamp AS created_at)
    FROM raw_clickstream)
