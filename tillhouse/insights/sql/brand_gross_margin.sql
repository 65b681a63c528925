WITH first_listings AS (
    SELECT * FROM $tidy_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_no) = 1
),
sums AS (
    SELECT
        category, brand,
        sum(quantity)::BIGINT AS units,
        sum(revenue::DECIMAL(28, 6)) AS earned,
        sum(quantity * cost_price::DECIMAL(18, 6)) AS paid
    FROM $tidy_orders JOIN first_listings USING (product_id)
    WHERE status = 'Delivered' AND revenue IS NOT NULL AND quantity IS NOT NULL AND cost_price IS NOT NULL
    GROUP BY category, brand
)
SELECT
    category, brand, units, earned::DOUBLE AS revenue, paid::DOUBLE AS cost,
    100 * (earned - paid)::DOUBLE / nullif(earned, 0)::DOUBLE AS margin_pct
FROM sums
