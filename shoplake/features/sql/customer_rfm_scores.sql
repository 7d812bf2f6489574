-- Decimals keep a cut point that falls on a value from being off by floating-point error.
WITH buyers AS (
    SELECT customer_id, days_since_last_order AS recency_days, total_orders AS frequency,
        round(total_spend, 2) AS monetary
    FROM gold_customer_ltv WHERE days_since_last_order IS NOT NULL),
cuts AS (
    SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8])::decimal(24, 6)[] AS r,
        quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8])::decimal(24, 6)[] AS f,
        quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8])::decimal(24, 6)[] AS m
    FROM buyers)
SELECT buyers.*,
    5 - len([cut FOR cut IN r IF cut < recency_days])::int AS r_score,
    1 + len([cut FOR cut IN f IF cut < frequency])::int AS f_score,
    1 + len([cut FOR cut IN m IF cut < monetary::decimal(24, 6)])::int AS m_score,
    concat(r_score, f_score, m_score) AS rfm_code
FROM buyers, cuts
