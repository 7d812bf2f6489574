SELECT *,
    CASE WHEN quantity_on_hand > quantity_reserved
         THEN quantity_on_hand - quantity_reserved ELSE 0 END AS quantity_available,
    CASE WHEN quantity_available = 0 THEN 'out_of_stock'
         WHEN quantity_available <= reorder_point THEN 'low_stock'
         ELSE 'in_stock' END AS stock_status,
    quantity_available <= reorder_point AS needs_reorder,
    (DATE '2024-12-31' - last_restocked)::int AS days_since_restock
FROM (
    SELECT * REPLACE (
        try_cast(quantity_on_hand AS int) AS quantity_on_hand,
        try_cast(quantity_reserved AS int) AS quantity_reserved,
        try_cast(reorder_point AS int) AS reorder_point,
        try_cast(reorder_quantity AS int) AS reorder_quantity,
        try_cast(unit_cost AS double) AS unit_cost,
        try_cast(last_restocked AS date) AS last_restocked,
        try_cast(trim(created_at) AS timestamptz)::timestamp AS created_at,
        try_cast(trim(updated_at) AS timestamptz)::timestamp AS updated_at)
    FROM raw_inventory AS r
    QUALIFY 1 = row_number() OVER (
        PARTITION BY inventory_id
        ORDER BY try_cast(trim(r.updated_at) AS timestamptz) DESC,
                 r.product_id DESC, r.warehouse_id DESC, r.quantity_on_hand DESC,
                 r.quantity_reserved DESC, r.reorder_point DESC, r.reorder_quantity DESC,
                 r.unit_cost DESC, r.last_restocked DESC, r.created_at DESC, r.updated_at DESC))
