SELECT * EXCLUDE (row_no) FROM $numbered_branch_customers
