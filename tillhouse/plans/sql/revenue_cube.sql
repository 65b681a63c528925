SELECT
    grouping(order_year, category, segment, channel)::INTEGER AS rolled_up,
    order_year, category, segment, channel,
    count(order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM $delivered_facts
GROUP BY CUBE (order_year, category, segment, channel)
HAVING count(*) > 0
