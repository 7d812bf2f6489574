SELECT dimension, member,
    coalesce(sum(gross_revenue), 0) AS gross_revenue, coalesce(sum(net_revenue), 0) AS net_revenue,
    coalesce(sum(total_discounts), 0) AS total_discounts, sum(total_orders)::bigint AS total_orders,
    avg(discount_rate_pct) AS avg_discount_rate_pct
FROM (
    SELECT *, unnest(['day', 'month', 'channel', 'segment', 'day_type']) AS dimension,
        unnest([order_date::varchar, strftime(order_date, '%Y-%m'), channel, customer_segment,
                ['Weekday', 'Weekend'][is_weekend::int + 1]]) AS member
    FROM gold_daily_revenue)
WHERE member IS NOT NULL
GROUP BY ALL
