-- The exact figures that the monthly sketches estimate.
WITH buying AS (
    SELECT
        customer_id,
        strftime(order_date, '%Y-%m') AS "month",
        year(order_date) || '-Q' || quarter(order_date) AS "quarter",
        year(order_date)::VARCHAR AS "year",
        'all' AS "all"
    FROM $tidy_orders
    WHERE status = 'Delivered' AND order_date IS NOT NULL AND customer_id IS NOT NULL
)
SELECT grain, period_label, count(*) AS orders, count(DISTINCT customer_id) AS customers
FROM (UNPIVOT buying ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME grain VALUE period_label)
GROUP BY ALL
