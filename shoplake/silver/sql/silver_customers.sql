SELECT * REPLACE (
        lower(trim(email, ' ')) AS email,
        try_cast(signup_date AS date) AS signup_date,
        CASE WHEN lower(segment) IN ('bronze', 'silver', 'gold', 'platinum')
             THEN lower(segment) ELSE 'unknown' END AS segment,
        try_cast(age AS int) AS age,
        CASE WHEN gender IN ('M', 'F', 'Other') THEN gender END AS gender,
        CASE WHEN lower(preferred_channel) IN ('email', 'sms', 'app')
             THEN lower(preferred_channel) ELSE 'none' END AS preferred_channel,
        try_cast(trim(is_churned) AS boolean) AS is_churned,
        try_cast(churn_date AS date) AS churn_date,
        try_cast(trim(created_at) AS timestamptz)::timestamp AS created_at,
        try_cast(trim(updated_at) AS timestamptz)::timestamp AS updated_at),
    array_to_string(
        [upper(word[1]) || lower(word[2:])
         FOR word IN string_split(concat_ws(' ', first_name, last_name), ' ')], ' ') AS full_name,
    (DATE '2024-12-31' - try_cast(r.signup_date AS date))::int AS customer_tenure_days
FROM raw_customers AS r
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY try_cast(trim(r.updated_at) AS timestamptz) DESC,
             r.first_name DESC, r.last_name DESC, r.email DESC, r.phone DESC, r.city DESC,
             r.state DESC, r.zip_code DESC, r.country DESC, r.signup_date DESC, r.segment DESC,
             r.age DESC, r.gender DESC, r.preferred_channel DESC, r.is_churned DESC,
             r.churn_date DESC, r.created_at DESC, r.updated_at DESC)
