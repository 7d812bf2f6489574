SELECT line_id, file_name, if(f IS NULL, 'quarantined', 'accepted') AS outcome,
    f[1] AS order_id, f[2] AS customer_id, f[3] AS order_date, f[4] AS order_timestamp,
    f[5] AS status, f[6] AS channel, f[7] AS num_items, f[8] AS product_ids, f[9] AS subtotal,
    f[10] AS discount_amount, f[11] AS tax_amount, f[12] AS total_amount, f[13] AS currency,
    f[14] AS promo_code, f[15] AS is_anomaly, f[16] AS created_at, f[17] AS updated_at,
    CASE WHEN f IS NULL THEN line_text END AS _corrupt_record
FROM (
    SELECT *, CASE WHEN len(fields) = 17 THEN [
        nullif(if(field LIKE '"%',
                  replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field), '')
        FOR field IN fields] END AS f
    FROM (
        SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?|[^,]*)', 1) AS fields
        FROM order_feed_lines
        WHERE line_no <> 1 AND trim(line_text, ' ') <> ''))
