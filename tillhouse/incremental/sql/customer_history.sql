WITH customer_rows AS (
    SELECT * FROM $first_customers
    UNION ALL BY NAME
    (SELECT * FROM customer_updates
     QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY update_no DESC) = 1)
),
openings AS (
    SELECT * FROM $tidy_customer_rows
    WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
    QUALIFY row_number() OVER w = 1
         OR city IS DISTINCT FROM lag(city) OVER w
         OR segment IS DISTINCT FROM lag(segment) OVER w
)
SELECT customer_id, row_number() OVER w AS version_no, city, segment, updated_at AS valid_from,
    lead(updated_at) OVER w AS valid_to
FROM openings
WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at NULLS FIRST)
