WITH lines AS (
    SELECT '01_total_kpis' AS report, row_number() OVER () AS position, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM $total_kpis
    UNION ALL BY NAME
    SELECT '02_monthly_revenue' AS report, row_number() OVER () AS position, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM $monthly_revenue
    UNION ALL BY NAME
    SELECT '03_top_10_customers' AS report, row_number() OVER () AS position, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM $top_customers
    UNION ALL BY NAME
    SELECT '04_best_selling_products' AS report, row_number() OVER () AS position, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM $best_selling_products
    UNION ALL BY NAME
    SELECT '05_category_analysis' AS report, row_number() OVER () AS position, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM $category_analysis
    UNION ALL BY NAME
    SELECT '06_quarterly_growth' AS report, row_number() OVER () AS position, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM $quarterly_growth
    UNION ALL BY NAME
    SELECT '07_status_breakdown' AS report, row_number() OVER () AS position, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM $status_breakdown
    UNION ALL BY NAME
    SELECT '08_channel_performance' AS report, row_number() OVER () AS position, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM $channel_performance
    UNION ALL BY NAME
    SELECT '09_customer_segments' AS report, row_number() OVER () AS position, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM $customer_segments
    UNION ALL BY NAME
    SELECT '10_price_tier_revenue' AS report, row_number() OVER () AS position, coalesce(COLUMNS(*)::VARCHAR, '')
    FROM $price_tier_revenue
),
cells AS (
    SELECT *, column_name IN ('year_month', 'name', 'city', 'segment', 'product_name', 'category', 'status', 'channel',
                              'price_tier') AS is_text
    FROM (UNPIVOT lines ON COLUMNS(* EXCLUDE (report, position)) INTO NAME column_name VALUE cell)
)
SELECT
    report, position, column_name,
    if(is_text, nullif(cell, ''), NULL) AS text_value,
    if(is_text, NULL, try_cast(cell AS DOUBLE)) AS number_value
FROM cells
