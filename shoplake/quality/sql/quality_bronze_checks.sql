WITH code_lists(table_name, column_name, listed) AS (VALUES
    ('customers', 'segment', ['bronze', 'silver', 'gold', 'platinum']),
    ('orders', 'status', ['pending', 'confirmed', 'shipped', 'delivered', 'cancelled', 'returned']),
    ('payments', 'payment_status', ['success', 'failed', 'refunded', 'pending']),
    ('clickstream', 'event_type', ['page_view', 'product_view', 'add_to_cart', 'remove_from_cart',
                                   'checkout_start', 'purchase', 'search', 'wishlist_add']),
    ('shipments', 'status',
     ['processing', 'shipped', 'in_transit', 'delivered', 'delayed', 'lost'])),
counts AS (
    SELECT table_name, column_name, position, listed, count(*) FILTER (is_record) AS n,
        n - count(value) AS nulls, n - count(DISTINCT value) AS repeats,
        count(*) FILTER (NOT list_contains(listed, value)) AS unlisted
    FROM feed_cells LEFT JOIN code_lists USING (table_name, column_name)
    GROUP BY ALL)
SELECT table_name, 'row_count_check' AS rule_name, '*' AS column_name,
    if(n >= 100, 'PASS', 'FAIL') AS status, n::double AS metric, 100::double AS threshold,
    NULL::bigint AS bad_rows
FROM counts WHERE position = 1
UNION ALL
SELECT table_name, 'null_check', column_name, if(nulls * 20 <= n, 'PASS', 'FAIL'),
    round(nulls / greatest(n, 1) * 100, 2), 5, nulls
FROM counts
UNION ALL
SELECT table_name, 'duplicate_check', column_name, if(repeats * 100 <= n, 'PASS', 'FAIL'),
    round(repeats / greatest(n, 1) * 100, 4), 1, repeats
FROM counts WHERE position = 1
UNION ALL
SELECT table_name, 'enum_check', column_name, if(unlisted * 100 < greatest(n, 1), 'PASS', 'FAIL'),
    round(unlisted / greatest(n, 1) * 100, 4), 1, unlisted
FROM counts WHERE listed IS NOT NULL
