WITH versions AS (
    SELECT customer_id, try_cast(trim(updated_at) AS timestamptz)::timestamp AS valid_from,
        CASE WHEN lower(segment) IN ('bronze', 'silver', 'gold', 'platinum')
             THEN lower(segment) ELSE 'unknown' END AS segment,
        state,
        try_cast(trim(is_churned) AS boolean) AS is_churned
    FROM raw_customers AS r
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, valid_from
        ORDER BY r.first_name DESC, r.last_name DESC, r.email DESC, r.phone DESC, r.city DESC,
                 r.state DESC, r.zip_code DESC, r.country DESC, r.signup_date DESC, r.segment DESC,
                 r.age DESC, r.gender DESC, r.preferred_channel DESC, r.is_churned DESC)
), openings AS (
    SELECT * FROM versions
    QUALIFY [segment, state, is_churned::text] IS DISTINCT FROM
        lag([segment, state, is_churned::text])
            OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
), periods AS (
    SELECT *, (row_number() OVER in_order)::int AS period_no,
        lead(valid_from) OVER in_order AS valid_to
    FROM openings
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT p.*, valid_to IS NULL AS is_current,
    count(order_id) AS orders, coalesce(sum(total_amount), 0) AS order_amount
FROM periods AS p
LEFT JOIN silver_orders AS o ON o.customer_id = p.customer_id AND order_timestamp IS NOT NULL
    AND (period_no = 1 OR order_timestamp >= valid_from)
    AND (valid_to IS NULL OR order_timestamp < valid_to)
GROUP BY ALL
