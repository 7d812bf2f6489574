SELECT measure, member, n_rows, coalesce(total, 0)::double AS value_sum, value_mean
FROM (
    SELECT 'churn', 'all', count(*), sum(is_churned::int), avg(is_churned::int)
    FROM features_customer
    UNION ALL
    SELECT 'anomaly', 'all', count(*), sum(is_anomaly::int), avg(is_anomaly::int)
    FROM features_order_risk
    UNION ALL
    SELECT 'delay', 'all', count(*), sum(is_delayed), avg(is_delayed)
    FROM features_delivery
    UNION ALL
    SELECT 'churn_by_segment', segment, count(*), sum(is_churned::int), avg(is_churned::int)
    FROM features_customer GROUP BY segment
    UNION ALL
    SELECT 'demand_by_category', category, count(*), sum(orders_30d), avg(orders_30d)
    FROM features_product GROUP BY category
    UNION ALL
    SELECT 'on_time_by_carrier', carrier_encoded::varchar, count(*), sum(carrier_ontime_rate),
        avg(carrier_ontime_rate)
    FROM features_delivery GROUP BY carrier_encoded
) AS t(measure, member, n_rows, total, value_mean)
WHERE member IS NOT NULL
