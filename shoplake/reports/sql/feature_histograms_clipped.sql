SELECT feature,
    if(span = 0, 1, least(floor((value - low) * bins / span + 1e-12) + 1, bins))::int AS bin_no,
    low + (bin_no - 1) * span / bins AS bin_low, low + bin_no * span / bins AS bin_high,
    count(*) AS n_rows
FROM (
    SELECT *, min(value) OVER (PARTITION BY feature) AS low,
        max(value) OVER (PARTITION BY feature) - low AS span
    FROM (
        SELECT 'days_of_supply', 40, least(days_of_supply, 200) FROM features_product
        UNION ALL
        SELECT 'payment_lag_minutes', 50, least(greatest(payment_lag_minutes, 0), 500)
        FROM features_order_risk
        UNION ALL
        SELECT 'amount_z_score', 60, amount_z_score FROM features_order_risk
        UNION ALL
        SELECT 'delay_days', 30, least(delay_days, 30) FROM features_delivery WHERE delay_days > 0
    ) AS t(feature, bins, value))
GROUP BY feature, bin_no, low, span, bins
