-- Orders, buyers and revenue at every level of month, state and category.
SELECT
    grouping(order_month, customer_state, category)::BIGINT AS rollup_level,
    order_month,
    customer_state AS state,
    category,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_unique_id) AS unique_customers,
    sum(price)::DOUBLE AS total_revenue
FROM (SELECT DISTINCT * FROM {order_rows} WHERE active AND order_month IS NOT NULL)
JOIN (SELECT DISTINCT * FROM {category_item_rows}) USING (order_id)
JOIN customers USING (customer_id)
GROUP BY CUBE (order_month, customer_state, category)
HAVING total_orders > 0
