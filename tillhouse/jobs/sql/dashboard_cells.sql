-- Each cell is wrapped in a list, so that unpivoting keeps null cells but drops the other panels' columns.
WITH lines AS (
    SELECT 'r01_total_kpis' AS panel, row_number() OVER () AS place, [COLUMNS(*)::VARCHAR]
    FROM $total_kpis
    UNION ALL BY NAME
    SELECT 'r02_monthly_revenue' AS panel, row_number() OVER () AS place, [COLUMNS(*)::VARCHAR]
    FROM $monthly_revenue
    UNION ALL BY NAME
    SELECT 'r03_top_10_customers' AS panel, row_number() OVER () AS place, [COLUMNS(*)::VARCHAR]
    FROM $top_customers
    UNION ALL BY NAME
    SELECT 'r04_best_selling_products' AS panel, row_number() OVER () AS place, [COLUMNS(*)::VARCHAR]
    FROM $best_selling_products
    UNION ALL BY NAME
    SELECT 'r05_category_analysis' AS panel, row_number() OVER () AS place, [COLUMNS(*)::VARCHAR]
    FROM $category_analysis
    UNION ALL BY NAME
    SELECT 'r06_quarterly_growth' AS panel, row_number() OVER () AS place, [COLUMNS(*)::VARCHAR]
    FROM $quarterly_growth
    UNION ALL BY NAME
    SELECT 'r07_status_breakdown' AS panel, row_number() OVER () AS place, [COLUMNS(*)::VARCHAR]
    FROM $status_breakdown
    UNION ALL BY NAME
    SELECT 'r09_customer_segments' AS panel, row_number() OVER () AS place, [COLUMNS(*)::VARCHAR]
    FROM $customer_segments
    UNION ALL BY NAME
    SELECT 'payment_breakdown' AS panel,
        row_number() OVER (ORDER BY payment_method NULLS FIRST) AS place,
        [COLUMNS(*)::VARCHAR]
    FROM $payment_breakdown
    UNION ALL BY NAME
    SELECT 'weekday_heatmap' AS panel,
        row_number() OVER (ORDER BY day_of_week NULLS FIRST, order_month NULLS FIRST) AS place,
        [COLUMNS(*)::VARCHAR]
    FROM $weekday_heatmap
    UNION ALL BY NAME
    SELECT 'category_share' AS panel,
        row_number() OVER (ORDER BY category NULLS FIRST) AS place,
        [COLUMNS(*)::VARCHAR]
    FROM $category_share
    UNION ALL BY NAME
    SELECT 'category_tier_revenue' AS panel,
        row_number() OVER (ORDER BY level NULLS FIRST, category NULLS FIRST, price_tier NULLS FIRST) AS place,
        [COLUMNS(*)::VARCHAR]
    FROM $category_tier_revenue
    UNION ALL BY NAME
    SELECT 'age_group_revenue' AS panel,
        row_number() OVER (ORDER BY age_group NULLS FIRST) AS place,
        [COLUMNS(*)::VARCHAR]
    FROM $age_group_revenue
    UNION ALL BY NAME
    SELECT 'top_cities' AS panel, row_number() OVER () AS place, [COLUMNS(*)::VARCHAR]
    FROM $top_cities
    UNION ALL BY NAME
    SELECT 'paginate_fact_orders' AS panel,
        row_number() OVER (ORDER BY position NULLS FIRST) AS place,
        [COLUMNS(*)::VARCHAR]
    FROM $fact_orders_page
),
cells AS (
    SELECT *, column_name IN ('age_group', 'category', 'channel', 'city', 'customer_id', 'day_of_week', 'name',
                              'order_date', 'order_id', 'payment_method', 'price_tier', 'product_id', 'product_name',
                              'segment', 'shipping_city', 'status', 'year_month') AS is_text
    FROM (UNPIVOT lines ON COLUMNS(* EXCLUDE (panel, place)) INTO NAME column_name VALUE cell)
)
SELECT
    panel, place AS position, column_name,
    if(is_text, cell[1], NULL) AS text_value,
    if(is_text, NULL, try_cast(cell[1] AS DOUBLE)) AS number_value
FROM cells
