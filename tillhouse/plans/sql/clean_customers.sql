SELECT * EXCLUDE (row_no) REPLACE (coalesce(age, median(age) OVER ()) AS age)
FROM $tidy_customers
