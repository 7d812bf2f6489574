SELECT *,
    payment_status = 'failed' AS is_failed,
    payment_status = 'refunded' AS is_refunded,
    (floor(epoch(paid_at)) - floor(epoch(created_at))) / 60 AS payment_lag_minutes
FROM (
    SELECT * REPLACE (
        try_cast(amount AS double) AS amount,
        try_cast(trim(paid_at) AS timestamptz)::timestamp AS paid_at,
        try_cast(trim(created_at) AS timestamptz)::timestamp AS created_at,
        try_cast(trim(updated_at) AS timestamptz)::timestamp AS updated_at)
    FROM raw_payments AS r
    QUALIFY 1 = row_number() OVER (
        PARTITION BY payment_id
        ORDER BY try_cast(trim(r.updated_at) AS timestamptz) DESC,
                 r.order_id DESC, r.customer_id DESC, r.payment_method DESC,
                 r.payment_status DESC, r.amount DESC, r.currency DESC, r.gateway DESC,
                 r.transaction_id DESC, r.failure_reason DESC, r.paid_at DESC, r.created_at DESC,
                 r.updated_at DESC))
