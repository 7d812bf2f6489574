SELECT carrier, avg(on_time::int) AS carrier_ontime_rate, avg(transit_days) AS carrier_avg_transit,
    avg(delay_days) AS carrier_avg_delay
FROM silver_shipments
WHERE status = 'delivered' AND carrier IS NOT NULL
GROUP BY carrier
