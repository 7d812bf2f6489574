-- Every value of every numeric column of the feature tables, one per row.
SELECT * FROM (
    SELECT 'customer_features' AS table_name,
        COLUMNS(* EXCLUDE (customer_id, segment, gender, preferred_channel, is_churned,
                           signup_date, last_order_date, first_order_date))::double
    FROM features_customer
    UNION ALL BY NAME
    SELECT 'product_features' AS table_name,
        COLUMNS(* EXCLUDE (product_id, product_name, category, sub_category, brand, is_active,
                           margin_bucket, price_tier))::double
    FROM features_product
    UNION ALL BY NAME
    SELECT 'order_risk_features' AS table_name,
        COLUMNS(* EXCLUDE (order_id, payment_id, customer_id, order_date, is_weekend, is_failed,
                           is_anomaly))::double
    FROM features_order_risk
    UNION ALL BY NAME
    SELECT 'delivery_features' AS table_name,
        COLUMNS(* EXCLUDE (shipment_id, order_id, customer_id))::double
    FROM features_delivery
) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
