SELECT
    *,
    CASE WHEN sell_price < 200 THEN 'Budget' WHEN sell_price < 1000 THEN 'Mid-Range'
         WHEN sell_price < 5000 THEN 'Premium' ELSE 'Luxury' END AS price_tier
FROM $clean_products
