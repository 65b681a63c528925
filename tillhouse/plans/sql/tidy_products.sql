WITH priced AS (
    SELECT * REPLACE (
        coalesce(brand, 'Unknown') AS brand,
        CASE WHEN NOT isnan(cost_price) THEN cost_price END AS cost_price,
        CASE WHEN NOT isnan(sell_price) THEN sell_price END AS sell_price
    )
    FROM raw_products
)
SELECT *, round_even((sell_price - cost_price) / sell_price * 100 * 100, 0) / 100 AS margin_pct
FROM priced
WHERE sell_price IS NULL OR sell_price > 0
