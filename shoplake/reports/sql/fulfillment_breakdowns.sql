SELECT dimension, member, sum(k.total_shipments)::bigint AS total_shipments,
    coalesce(sum(k.on_time_shipments), 0)::bigint AS on_time_shipments,
    coalesce(sum(delayed_shipments), 0)::bigint AS delayed_shipments,
    round(coalesce(sum(k.on_time_shipments), 0) / sum(k.total_shipments) * 100, 1)
        AS on_time_rate_pct,
    avg(avg_transit_days) AS avg_transit_days
FROM (
    SELECT *, unnest(['carrier', 'week']) AS dimension, unnest([carrier, week::varchar]) AS member
    FROM gold_fulfillment_kpis) AS k
WHERE member IS NOT NULL
GROUP BY ALL
