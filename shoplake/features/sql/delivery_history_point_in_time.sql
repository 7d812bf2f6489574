WITH shipments AS (SELECT *, shipped_at::date AS ship_date FROM silver_shipments),
history AS (
    SELECT day, h.*
    FROM (SELECT DISTINCT ship_date AS day FROM shipments)
    JOIN shipments AS h
        ON h.status = 'delivered' AND h.ship_date < day AND h.actual_delivery < day),
carriers AS (
    SELECT day AS ship_date, carrier, count(*) AS n, avg(on_time::int) AS carrier_ontime_rate,
        avg(transit_days) AS carrier_avg_transit, avg(delay_days) AS carrier_avg_delay
    FROM history GROUP BY day, carrier),
warehouses AS (
    SELECT day AS ship_date, origin_warehouse, count(*) AS n, avg(is_delayed::int) AS wh_delay_rate
    FROM history GROUP BY day, origin_warehouse)
SELECT shipment_id, carrier, origin_warehouse, ship_date,
    coalesce(carriers.n, 0) AS carrier_deliveries,
    carrier_ontime_rate, carrier_avg_transit, carrier_avg_delay,
    coalesce(warehouses.n, 0) AS wh_deliveries, wh_delay_rate
FROM shipments
LEFT JOIN carriers USING (ship_date, carrier)
LEFT JOIN warehouses USING (ship_date, origin_warehouse)
