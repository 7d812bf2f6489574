SELECT customer_id, full_name, email, segment, round(total_spend, 2) AS total_spend, ltv_tier,
    days_since_last_order, total_orders, is_churned
FROM gold_customer_ltv
WHERE NOT is_churned AND ltv_tier IN ('top', 'high') AND days_since_last_order BETWEEN 60 AND 180
