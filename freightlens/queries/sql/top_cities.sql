-- The 20 cities with the most orders.
SELECT
    customer_city AS city,
    state,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_unique_id) AS unique_customers,
    sum(paid)::DOUBLE AS total_revenue,
    round(avg(paid)::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value
FROM {demand_rows}
GROUP BY 1, 2
ORDER BY total_orders DESC, city NULLS LAST, state NULLS LAST
LIMIT 20
