WITH tables (table_name, row_count, column_count, total) AS (
    SELECT 'dim_customers', count(*), 9, sum(tenure_days::DECIMAL(28, 6)) FROM $dim_customers
    UNION ALL SELECT 'dim_products', count(*), 8, sum(margin_pct::DECIMAL(28, 6)) FROM $dim_products
    UNION ALL SELECT 'fact_orders', count(*), 23, sum(discount_amount::DECIMAL(28, 6)) FROM $fact_orders
    UNION ALL SELECT 'monthly_revenue', count(*), 3, sum(revenue::DECIMAL(28, 6)) FROM $agg_monthly_revenue
    UNION ALL SELECT 'category_revenue', count(*), 3, sum(revenue::DECIMAL(28, 6)) FROM $agg_category_revenue
    UNION ALL SELECT 'top_customers', count(*), 5, sum(total_spent::DECIMAL(28, 6)) FROM $agg_top_customers
    UNION ALL SELECT 'top_products', count(*), 5, sum(revenue::DECIMAL(28, 6)) FROM $agg_top_products
    UNION ALL SELECT 'quarterly_growth', count(*), 4, sum(quarterly_revenue::DECIMAL(28, 6)) FROM $agg_quarterly_growth
    UNION ALL SELECT 'segment_revenue', count(*), 2, sum(net_revenue::DECIMAL(28, 6)) FROM $agg_segment_revenue
)
SELECT table_name, row_count, column_count::BIGINT AS column_count, coalesce(total, 0)::DOUBLE AS control_total
FROM tables
