WITH order_rows AS $first_orders
SELECT * FROM $tidy_order_rows
