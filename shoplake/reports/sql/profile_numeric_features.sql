SELECT * EXCLUDE (per_bin),
    array_to_string([coalesce(per_bin[bin], 0) FOR bin IN range(1, 41)], ',') AS bin_counts
FROM (
    SELECT table_name, column_name, count(*) AS n_values, min(value) AS min_value,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3, max(value) AS max_value,
        histogram(if(span = 0, 1, least(floor(above_min * 40 / span) + 1, 40))::bigint) AS per_bin
    FROM (
        SELECT *, value - min(value) OVER feature AS above_min,
            max(value) OVER feature - min(value) OVER feature AS span
        FROM numeric_feature_values
        WINDOW feature AS (PARTITION BY table_name, column_name))
    GROUP BY ALL)
