SELECT l.segment, count(*) AS customers, sum(versions)::bigint AS feed_rows,
    sum(l.total_spend) AS lifetime_spend, avg(clicks_30d) AS avg_clicks_30d
FROM gold_customer_ltv AS l
JOIN features_customer USING (customer_id)
JOIN (SELECT customer_id, count(*) AS versions FROM raw_customers GROUP BY ALL) USING (customer_id)
GROUP BY l.segment
