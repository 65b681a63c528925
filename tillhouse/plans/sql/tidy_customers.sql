WITH customer_rows AS $first_customers
SELECT * FROM $tidy_customer_rows
