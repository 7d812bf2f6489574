SELECT sales.*,
    if(gross_revenue = 0, 0, total_discounts / gross_revenue * 100) AS discount_rate_pct,
    (SELECT count(*) FROM gold_customer_ltv) AS total_customers,
    (SELECT count(*) FROM gold_customer_ltv AS c WHERE c.total_orders > 0) AS paying_customers,
    (SELECT avg(is_churned::int) * 100 FROM gold_customer_ltv) AS churn_rate_pct,
    (SELECT avg(k.on_time_rate_pct) FROM gold_fulfillment_kpis AS k) AS on_time_rate_pct
FROM (
    SELECT coalesce(sum(gross_revenue), 0) AS gross_revenue,
        coalesce(sum(net_revenue), 0) AS net_revenue,
        coalesce(sum(total_orders), 0)::bigint AS total_orders,
        coalesce(sum(total_discounts), 0) AS total_discounts,
        avg(avg_order_value) AS avg_order_value
    FROM gold_daily_revenue) AS sales
