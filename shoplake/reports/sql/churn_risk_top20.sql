SELECT customer_id, full_name, segment, total_spend, total_orders, days_since_last_order, ltv_tier
FROM gold_customer_ltv
WHERE NOT is_churned AND ltv_tier IN ('top', 'high')
    AND (days_since_last_order IS NULL OR days_since_last_order > 60)
ORDER BY total_spend DESC, customer_id
LIMIT 20
