WITH sold AS (
    SELECT
        category, order_year, product_id,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue
    FROM $delivered_facts
    WHERE category IS NOT NULL AND order_year IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    category, order_year,
    row_number() OVER (PARTITION BY category, order_year ORDER BY revenue DESC, product_id) AS position,
    product_id, units, revenue
FROM sold
QUALIFY position <= 10
