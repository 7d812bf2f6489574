-- The quality report without its free text and clock time. Each table gets one blank row, which is
-- not counted, so that the rules of an empty table are listed too.
WITH cells AS (
    SELECT 'customers_clean' AS table_name, 'customer_id' AS id_column,
        unnest(['customer_id', 'email', 'signup_date', 'segment']) AS column_name,
        unnest([customer_id, email, signup_date::varchar, segment]) AS value,
        ['bronze', 'silver', 'gold', 'platinum', 'unknown'] AS listed
    FROM (FROM silver_customers UNION ALL BY NAME SELECT NULL AS customer_id)
    UNION ALL
    SELECT 'orders_enriched', 'order_id',
        unnest(['order_id', 'customer_id', 'order_date', 'total_amount', 'status']),
        unnest([order_id, customer_id, order_date::varchar, total_amount::varchar, status]),
        ['pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned', 'unknown']
    FROM (FROM silver_orders UNION ALL BY NAME SELECT NULL AS order_id)
    UNION ALL
    SELECT 'payments_validated', 'payment_id', unnest(['payment_id', 'order_id', 'amount']),
        unnest([payment_id, order_id, amount::varchar]), NULL
    FROM (FROM silver_payments UNION ALL BY NAME SELECT NULL AS payment_id)
    UNION ALL
    SELECT 'shipments_enriched', 'shipment_id', unnest(['shipment_id', 'order_id', 'carrier']),
        unnest([shipment_id, order_id, carrier]), NULL
    FROM (FROM silver_shipments UNION ALL BY NAME SELECT NULL AS shipment_id)),
counts AS (
    SELECT table_name, id_column, column_name, count(*) - 1 AS n,
        n - count(value) AS nulls, n - count(DISTINCT value) AS repeats,
        count(*) FILTER (NOT list_contains(listed, value)) AS unlisted
    FROM cells GROUP BY ALL)
SELECT table_name, 'row_count_check' AS rule_name, '*' AS column_name,
    if(n >= 100, 'PASS', 'FAIL') AS status, n::double AS metric, 100::double AS threshold
FROM counts WHERE counts.column_name = id_column
UNION ALL
SELECT table_name, 'duplicate_check', column_name, if(repeats * 100 <= n, 'PASS', 'FAIL'),
    round(repeats / greatest(n, 1) * 100, 4), 1
FROM counts WHERE column_name = id_column
UNION ALL
SELECT table_name, 'null_check', column_name, if(nulls * 20 <= n, 'PASS', 'FAIL'),
    round(nulls / greatest(n, 1) * 100, 2), 5
FROM counts WHERE column_name NOT IN ('segment', 'status')
UNION ALL
SELECT table_name, 'enum_check', column_name, if(unlisted * 100 < greatest(n, 1), 'PASS', 'FAIL'),
    round(unlisted / greatest(n, 1) * 100, 4), 1
FROM counts WHERE column_name IN ('segment', 'status')
