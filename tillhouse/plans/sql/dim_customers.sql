SELECT
    customer_id, name, city, segment, age, signup_date,
    CASE WHEN age <= 0 THEN NULL WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45'
         WHEN age <= 60 THEN '46-60' WHEN age <= 120 THEN '60+' END AS age_group,
    floor((epoch(TIMESTAMP '2024-01-02') - epoch(signup_date)) / 86400)::BIGINT AS tenure_days,
    year(signup_date) AS customer_since_year
FROM $clean_customers
