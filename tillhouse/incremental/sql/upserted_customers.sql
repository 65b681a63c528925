WITH stored AS $dim_customers,
filled AS (
    WITH customer_rows AS (
        SELECT * FROM customer_updates
        WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, update_no DESC) = 1
    )
    SELECT * REPLACE (coalesce(age, (SELECT median(age) FROM $first_customers WHERE NOT isnan(age))) AS age)
    FROM $tidy_customer_rows
),
winners AS (
    SELECT
        customer_id, name, city, segment, age, signup_date,
        CASE WHEN age <= 0 THEN NULL WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
             WHEN age <= 45 THEN '36-45' WHEN age <= 60 THEN '46-60' WHEN age <= 120 THEN '60+' END AS age_group,
        floor((epoch(TIMESTAMP '2024-01-02') - epoch(signup_date)) / 86400)::BIGINT AS tenure_days,
        year(signup_date) AS customer_since_year
    FROM filled
)
SELECT *, if(customer_id IN (SELECT customer_id FROM stored), 'updated', 'inserted') AS change_kind FROM winners
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN winners USING (customer_id)
