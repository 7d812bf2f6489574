(SELECT 'recency_spend' AS chart, customer_id, days_since_last_order::double AS x,
     total_spend AS y, ltv_tier AS series
 FROM gold_customer_ltv WHERE total_orders > 0 AND days_since_last_order IS NOT NULL
 ORDER BY customer_id LIMIT 2000)
UNION ALL
(SELECT 'clicks_spend', customer_id, clicks_30d, total_spend,
     ['Active', 'Churned'][is_churned::int + 1]
 FROM features_customer ORDER BY customer_id LIMIT 2000)
