-- The five categories with the most orders.
SELECT category, sum(daily_orders)::BIGINT AS total_orders
FROM {mart_category_daily}
GROUP BY 1
ORDER BY total_orders DESC, category
LIMIT 5
