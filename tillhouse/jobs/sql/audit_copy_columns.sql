WITH c AS $clean_customers, p AS $clean_products, o AS $clean_orders,
wide AS (
    SELECT 'customers_clean' AS output, count(*) AS row_count,
        [count(nullif(COLUMNS(*)::VARCHAR, '')), sum(length(COLUMNS(*)::VARCHAR))::BIGINT] FROM c
    UNION ALL BY NAME
    SELECT 'products_clean' AS output, count(*) AS row_count,
        [count(nullif(COLUMNS(*)::VARCHAR, '')), sum(length(COLUMNS(*)::VARCHAR))::BIGINT] FROM p
    UNION ALL BY NAME
    SELECT 'orders_clean' AS output, count(*) AS row_count,
        [count(nullif(COLUMNS(*)::VARCHAR, '')), sum(length(COLUMNS(*)::VARCHAR))::BIGINT] FROM o
)
SELECT
    output, column_name, row_count, figures[1] AS filled_count,
    CASE WHEN column_name NOT IN ('age', 'signup_date', 'cost_price', 'sell_price', 'margin_pct', 'order_date',
                                  'quantity', 'discount', 'revenue', 'is_outlier')
         THEN coalesce(figures[2], 0) END AS text_length
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (output, row_count)) INTO NAME column_name VALUE figures)
