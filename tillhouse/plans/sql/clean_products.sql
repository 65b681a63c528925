SELECT * EXCLUDE (row_no) FROM $tidy_products
