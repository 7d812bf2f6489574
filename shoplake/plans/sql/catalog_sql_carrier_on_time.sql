SELECT carrier, avg(on_time_rate_pct) AS avg_on_time_rate_pct
FROM gold_fulfillment_kpis
GROUP BY ALL
