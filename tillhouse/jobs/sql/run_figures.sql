SELECT
    (SELECT count(*) FROM $fact_orders) AS fact_rows,
    (SELECT count(*) FROM $fact_orders WHERE is_outlier = 1) AS outlier_rows,
    total_orders,
    total_revenue
FROM $total_kpis
