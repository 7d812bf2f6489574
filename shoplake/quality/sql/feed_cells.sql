-- Every value of every raw feed, one per row, with the position of its column. Each feed also gets
-- one blank row, which is no record, so that the columns of an empty feed are listed too.
SELECT table_name, unnest(names) AS column_name, unnest(cells) AS value,
    generate_subscripts(names, 1) AS position, cells[1] IS NOT NULL AS is_record
FROM (
    SELECT 'customers', json_keys(to_json(r)), [*COLUMNS(*)]
    FROM (FROM raw_customers UNION ALL BY NAME SELECT NULL AS customer_id) AS r
    UNION ALL
    SELECT 'products', json_keys(to_json(r)), [*COLUMNS(*)]
    FROM (FROM raw_products UNION ALL BY NAME SELECT NULL AS product_id) AS r
    UNION ALL
    SELECT 'orders', json_keys(to_json(r)), [*COLUMNS(*)]
    FROM (FROM raw_orders UNION ALL BY NAME SELECT NULL AS order_id) AS r
    UNION ALL
    SELECT 'payments', json_keys(to_json(r)), [*COLUMNS(*)]
    FROM (FROM raw_payments UNION ALL BY NAME SELECT NULL AS payment_id) AS r
    UNION ALL
    SELECT 'inventory', json_keys(to_json(r)), [*COLUMNS(*)]
    FROM (FROM raw_inventory UNION ALL BY NAME SELECT NULL AS inventory_id) AS r
    UNION ALL
    SELECT 'clickstream', json_keys(to_json(r)), [*COLUMNS(*)]
    FROM (FROM raw_clickstream UNION ALL BY NAME SELECT NULL AS event_id) AS r
    UNION ALL
    SELECT 'shipments', json_keys(to_json(r)), [*COLUMNS(*)]
    FROM (FROM raw_shipments UNION ALL BY NAME SELECT NULL AS shipment_id) AS r
) AS t(table_name, names, cells)
