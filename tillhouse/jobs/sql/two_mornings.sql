WITH early_orders AS (SELECT * FROM raw_orders WHERE received_at < TIMESTAMP '2024-01-01 06:00:00')
SELECT DATE '2024-01-01' AS run_date, *, (SELECT sum(tenure_days - 1)::BIGINT FROM $dim_customers) AS tenure_days_sum
FROM (WITH raw_orders AS (FROM early_orders) FROM $run_figures)
UNION ALL
SELECT DATE '2024-01-02', *, (SELECT sum(tenure_days)::BIGINT FROM $dim_customers)
FROM $run_figures
