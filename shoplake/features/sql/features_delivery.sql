SELECT shipment_id, order_id, s.customer_id,
    coalesce(num_items, 0) AS num_items,
    coalesce(total_amount, 0) AS total_amount,
    coalesce(weight_kg, 0) AS weight_kg,
    coalesce(shipping_cost, 0) AS shipping_cost,
    coalesce(hour(shipped_at), 0)::int AS ship_hour,
    coalesce(dayofweek(shipped_at) + 1, 0)::int AS ship_dow,
    coalesce(month(shipped_at), 0)::int AS ship_month,
    (ship_dow IN (1, 7))::int AS is_weekend_ship,
    coalesce(carrier_ontime_rate, 0) AS carrier_ontime_rate,
    coalesce(carrier_avg_transit, 0) AS carrier_avg_transit,
    coalesce(carrier_avg_delay, 0) AS carrier_avg_delay,
    coalesce(wh_delay_rate, 0) AS wh_delay_rate,
    coalesce(list_position(['USPS', 'FedEx', 'UPS', 'DHL', 'Amazon Logistics'], carrier), 0) - 1
        AS carrier_encoded,
    coalesce(
        list_position(['WH_EAST', 'WH_WEST', 'WH_CENTRAL', 'WH_SOUTH'], origin_warehouse), 0) - 1
        AS warehouse_encoded,
    CASE channel WHEN 'web' THEN 0 WHEN 'mobile_app' THEN 1 ELSE 2 END AS channel_encoded,
    (is_delayed IS TRUE)::int AS is_delayed,
    coalesce(delay_days, 0) AS delay_days
FROM silver_shipments AS s
LEFT JOIN silver_orders USING (order_id)
LEFT JOIN carrier_track_records USING (carrier)
LEFT JOIN warehouse_delay_rates USING (origin_warehouse)
