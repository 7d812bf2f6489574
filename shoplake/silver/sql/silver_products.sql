SELECT *,
    CASE WHEN margin_pct >= 60 THEN 'high' WHEN margin_pct >= 35 THEN 'medium'
         ELSE 'low' END AS margin_bucket,
    CASE WHEN unit_price >= 500 THEN 'premium' WHEN unit_price >= 100 THEN 'mid'
         ELSE 'value' END AS price_tier
FROM (
    SELECT * REPLACE (
        array_to_string([upper(word[1]) || lower(word[2:])
                         FOR word IN string_split(trim(category, ' '), ' ')], ' ') AS category,
        array_to_string([upper(word[1]) || lower(word[2:])
                         FOR word IN string_split(trim(brand, ' '), ' ')], ' ') AS brand,
        try_cast(unit_cost AS double) AS unit_cost,
        try_cast(unit_price AS double) AS unit_price,
        try_cast(margin_pct AS double) AS margin_pct,
        try_cast(weight_kg AS double) AS weight_kg,
        try_cast(trim(is_active) AS boolean) AS is_active,
        try_cast(launch_date AS date) AS launch_date,
        try_cast(trim(created_at) AS timestamptz)::timestamp AS created_at,
        try_cast(trim(updated_at) AS timestamptz)::timestamp AS updated_at)
    FROM raw_products AS r
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id
        ORDER BY try_cast(trim(r.updated_at) AS timestamptz) DESC,
                 r.product_name DESC, r.category DESC, r.sub_category DESC, r.brand DESC,
                 r.sku DESC, r.unit_cost DESC, r.unit_price DESC, r.margin_pct DESC,
                 r.weight_kg DESC, r.is_active DESC, r.launch_date DESC, r.supplier_id DESC,
                 r.created_at DESC, r.updated_at DESC))
