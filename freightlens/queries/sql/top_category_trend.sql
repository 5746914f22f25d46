-- Monthly orders and revenue of the five best-selling categories.
WITH leaders AS (
    SELECT category
    FROM {category_item_rows}
    GROUP BY 1
    ORDER BY sum(price) DESC NULLS FIRST, category
    LIMIT 5
)
SELECT
    category,
    order_month,
    count(DISTINCT order_id) AS monthly_orders,
    sum(price)::DOUBLE AS monthly_revenue
FROM {category_item_rows}
JOIN leaders USING (category)
JOIN {order_rows} USING (order_id)
WHERE active
GROUP BY 1, 2
