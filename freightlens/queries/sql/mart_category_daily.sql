-- The daily category mart.
SELECT
    order_date,
    category,
    count(DISTINCT order_id) AS daily_orders,
    sum(price)::DOUBLE AS daily_revenue
FROM {category_item_rows}
JOIN {order_rows} USING (order_id)
WHERE active AND order_date IS NOT NULL
GROUP BY 1, 2
