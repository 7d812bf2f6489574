SELECT carrier, sum(total_shipments)::bigint AS total_shipments,
    sum(delayed_shipments)::bigint AS delayed_shipments,
    round(avg(on_time_rate_pct), 2) AS avg_on_time_rate_pct,
    round(avg(avg_transit_days), 2) AS avg_transit_days,
    round(avg(avg_delay_days), 2) AS avg_delay_days,
    round(sum(total_shipping_cost), 2) AS total_shipping_cost,
    round(avg(avg_shipping_cost), 2) AS avg_cost_per_shipment
FROM gold_fulfillment_kpis
WHERE week >= DATE '2024-10-08'
GROUP BY ALL
