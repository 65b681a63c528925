WITH kept_customers AS $tidy_customers, kept_products AS $clean_products, kept_orders AS $clean_orders
SELECT table_name, metric, value::DOUBLE AS value
FROM (VALUES
    ('customers', 'rows_in', (SELECT count(*) FROM raw_customers)),
    ('customers', 'rows_out', (SELECT count(*) FROM kept_customers)),
    ('customers', 'duplicates_removed', (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM kept_customers)),
    ('customers', 'ages_missing', (SELECT count(*) FROM kept_customers WHERE age IS NULL)),
    ('customers', 'median_age', (SELECT median(age) FROM kept_customers)),
    ('customers', 'emails_invalid', (SELECT count(*) FROM kept_customers WHERE email IS NULL)),
    ('products', 'rows_in', (SELECT count(*) FROM raw_products)),
    ('products', 'rows_out', (SELECT count(*) FROM kept_products)),
    ('products', 'rows_dropped', (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM kept_products)),
    ('orders', 'rows_in', (SELECT count(*) FROM raw_orders)),
    ('orders', 'rows_out', (SELECT count(*) FROM kept_orders)),
    ('orders', 'duplicates_removed', (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM kept_orders)),
    ('orders', 'discounts_clipped',
        (SELECT count(*) FROM $first_orders WHERE NOT isnan(discount) AND discount NOT BETWEEN 0 AND 1)),
    ('orders', 'outliers_flagged', (SELECT count(*) FROM kept_orders WHERE is_outlier = 1)),
    ('orders', 'dates_invalid', (SELECT count(*) FROM kept_orders WHERE order_date IS NULL))
) figures (table_name, metric, value)
