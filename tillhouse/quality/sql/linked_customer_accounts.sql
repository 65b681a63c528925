WITH RECURSIVE accounts AS (SELECT * FROM $tidy_customers WHERE customer_id IS NOT NULL),
contacts AS (
    SELECT customer_id, 'email ' || lower(email) AS contact FROM accounts WHERE email IS NOT NULL
    UNION ALL SELECT customer_id, 'phone ' || phone FROM accounts WHERE regexp_matches(phone, '[1-9]')
),
spokes AS (SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b FROM contacts),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached (start_id, customer_id) AS (
    SELECT customer_id, customer_id FROM accounts WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT start_id, b FROM reached JOIN links ON customer_id = a
)
SELECT customer_id, min(start_id) AS group_id, count(*) OVER (PARTITION BY min(start_id)) AS group_size
FROM reached
GROUP BY customer_id
