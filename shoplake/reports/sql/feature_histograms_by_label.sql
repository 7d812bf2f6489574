SELECT feature, label,
    if(span = 0, 1, least(floor((value - low) * bins / span) + 1, bins))::int AS bin_no,
    low + (bin_no - 1) * span / bins AS bin_low, low + bin_no * span / bins AS bin_high,
    count(*) AS n_rows
FROM (
    SELECT *, min(value) OVER (PARTITION BY feature) AS low,
        max(value) OVER (PARTITION BY feature) - low AS span
    FROM (
        SELECT 'total_spend', 40, total_spend, ['Active', 'Churned'][is_churned::int + 1]
        FROM features_customer
        UNION ALL
        SELECT 'total_amount', 60, total_amount, ['Normal', 'Anomaly'][is_anomaly::int + 1]
        FROM features_order_risk
    ) AS t(feature, bins, value, label))
WHERE label IS NOT NULL
GROUP BY feature, label, bin_no, low, span, bins
