WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email ' || nullif(email, '') AS contact FROM silver_customers
    UNION ALL
    SELECT customer_id, 'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')
    FROM silver_customers),
links AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b
    FROM contacts WHERE contact IS NOT NULL),
neighbours AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT customer_id, customer_id AS origin FROM silver_customers
    UNION
    SELECT b, origin FROM reached JOIN neighbours ON a = customer_id WHERE origin < b),
people AS (SELECT customer_id, min(origin) AS person_id FROM reached GROUP BY ALL)
SELECT customer_id, person_id,
    count(*) OVER (PARTITION BY person_id) AS accounts,
    sum(total_spend) OVER (PARTITION BY person_id) AS person_spend
FROM people JOIN gold_customer_ltv USING (customer_id)
