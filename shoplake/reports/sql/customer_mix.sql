SELECT 'ltv_tier' AS dimension, ltv_tier AS member, count(*) AS customers,
    list_position(['no_purchase', 'low', 'medium', 'high', 'top'], ltv_tier) - 1 AS tier_order
FROM gold_customer_ltv GROUP BY ltv_tier
UNION ALL
SELECT 'segment', segment, count(*), NULL FROM gold_customer_ltv GROUP BY segment
