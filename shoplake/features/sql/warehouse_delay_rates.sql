SELECT origin_warehouse, avg(is_delayed::int) AS wh_delay_rate
FROM silver_shipments
WHERE origin_warehouse IS NOT NULL
GROUP BY origin_warehouse
