WITH sums AS (
    SELECT
        category, channel,
        count(*) AS fact_rows,
        count(*) FILTER (discount = 1) AS full_discount_rows,
        count(*) FILTER (discount > 0 AND discount < 1) AS discounted_rows,
        coalesce(sum(amount) FILTER (discount < 1), 0) AS net,
        coalesce(sum(discount_amount::DECIMAL(28, 6)) FILTER (discount < 1), 0) AS given
    FROM $delivered_facts
    GROUP BY category, channel
)
SELECT
    * EXCLUDE (net, given),
    net::DOUBLE AS net_revenue,
    given::DOUBLE AS discount_amount,
    100 * given::DOUBLE / nullif(net + given, 0)::DOUBLE AS discount_pct
FROM sums
