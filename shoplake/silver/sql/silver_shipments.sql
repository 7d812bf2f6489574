SELECT *,
    (actual_delivery - shipped_at::date)::int AS transit_days,
    actual_delivery <= estimated_delivery AS on_time
FROM (
    SELECT * REPLACE (
        try_cast(trim(shipped_at) AS timestamptz)::timestamp AS shipped_at,
        try_cast(estimated_delivery AS date) AS estimated_delivery,
        try_cast(actual_delivery AS date) AS actual_delivery,
        try_cast(trim(is_delayed) AS boolean) AS is_delayed,
        try_cast(delay_days AS int) AS delay_days,
        try_cast(weight_kg AS double) AS weight_kg,
        try_cast(shipping_cost AS double) AS shipping_cost,
        try_cast(trim(created_at) AS timestamptz)::timestamp AS created_at,
        try_cast(trim(updated_at) AS timestamptz)::timestamp AS updated_at)
    FROM raw_shipments AS r
    QUALIFY 1 = row_number() OVER (
        PARTITION BY shipment_id
        ORDER BY try_cast(trim(r.updated_at) AS timestamptz) DESC,
                 r.order_id DESC, r.customer_id DESC, r.carrier DESC, r.tracking_number DESC,
                 r.status DESC, r.origin_warehouse DESC, r.destination_zip DESC,
                 r.shipped_at DESC, r.estimated_delivery DESC, r.actual_delivery DESC,
                 r.is_delayed DESC, r.delay_days DESC, r.weight_kg DESC, r.shipping_cost DESC,
                 r.created_at DESC, r.updated_at DESC))
