SELECT date_trunc('week', shipped_at)::date AS week, carrier, origin_warehouse, channel,
    count(*) AS total_shipments,
    sum(is_delayed::int)::bigint AS delayed_shipments,
    sum(on_time::int)::bigint AS on_time_shipments,
    avg(transit_days) AS avg_transit_days,
    avg(delay_days) AS avg_delay_days,
    sum(shipping_cost) AS total_shipping_cost,
    avg(shipping_cost) AS avg_shipping_cost,
    round(on_time_shipments / total_shipments * 100, 2) AS on_time_rate_pct,
    round(delayed_shipments / total_shipments * 100, 2) AS delay_rate_pct
FROM silver_shipments LEFT JOIN silver_orders USING (order_id)
GROUP BY week, carrier, origin_warehouse, channel
