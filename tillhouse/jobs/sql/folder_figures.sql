WITH outcomes AS (
    SELECT folder,
        CASE WHEN bool_or(needed_by <> 'report') THEN 'failed' WHEN count(needed_by) > 0 THEN 'partial' ELSE 'ok' END
            AS outcome
    FROM (SELECT DISTINCT folder FROM csv_records) LEFT JOIN $missing_columns USING (folder)
    GROUP BY folder
),
order_rows AS (
    SELECT * FROM $numbered_branch_orders QUALIFY row_number() OVER (PARTITION BY folder, order_id ORDER BY row_no) = 1
),
flagged AS (
    SELECT *,
        quantile_cont(revenue, 0.25) OVER (PARTITION BY folder) AS q1,
        quantile_cont(revenue, 0.75) OVER (PARTITION BY folder) AS q3
    FROM $tidy_order_rows
),
figures AS (
    SELECT o.folder,
        count(*) AS fact_rows,
        count(*) FILTER (revenue NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS outlier_rows,
        count(DISTINCT order_id) FILTER (status = 'Delivered') AS total_orders,
        count(DISTINCT customer_id) FILTER (status = 'Delivered') AS total_customers,
        round(sum(revenue::DECIMAL(28, 6)) FILTER (status = 'Delivered'), 2)::DOUBLE AS total_revenue
    FROM flagged o
    LEFT JOIN (SELECT * FROM $numbered_branch_products WHERE sell_price IS NULL OR sell_price > 0) p
        ON o.folder = p.folder AND o.product_id IS NOT DISTINCT FROM p.product_id
    GROUP BY o.folder
)
SELECT folder, outcome,
    if(outcome = 'failed', NULL, coalesce(fact_rows, 0)) AS fact_rows,
    if(outcome = 'failed', NULL, coalesce(outlier_rows, 0)) AS outlier_rows,
    if(outcome = 'failed', NULL, coalesce(total_orders, 0)) AS total_orders,
    if(outcome = 'failed', NULL, coalesce(total_customers, 0)) AS total_customers,
    if(outcome = 'failed', NULL, total_revenue) AS total_revenue
FROM outcomes LEFT JOIN figures USING (folder)
