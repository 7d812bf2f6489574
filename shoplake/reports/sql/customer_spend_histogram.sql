WITH buyers AS (SELECT total_spend FROM gold_customer_ltv WHERE total_orders > 0),
bins AS (
    SELECT unnest(range(1, 51))::int AS bin_no, low, (high - low) / 50 AS width
    FROM (SELECT min(total_spend) AS low, max(total_spend) AS high FROM buyers)
    WHERE low IS NOT NULL)
SELECT bin_no, low + (bin_no - 1) * width AS bin_low, low + bin_no * width AS bin_high,
    count(total_spend) AS customers
FROM bins
LEFT JOIN buyers
    ON bin_no = if(width = 0, 1, least(floor((total_spend - low) / width + 1e-12) + 1, 50))
GROUP BY ALL
