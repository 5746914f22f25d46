-- The 25 categories most often late.
SELECT
    category AS product_category,
    count(DISTINCT order_id) AS total_orders,
    round(avg(lead_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
    round(
        (100 * count(DISTINCT order_id) FILTER (overdue) / total_orders)::DECIMAL(38, 10), 2
    )::DOUBLE AS late_rate_pct,
    round(avg(product_weight_g)::DECIMAL(38, 10), 0)::DOUBLE AS avg_product_weight_g
FROM {order_rows}
JOIN {category_item_rows} USING (order_id)
WHERE completed
GROUP BY 1
HAVING total_orders >= 50
ORDER BY late_rate_pct DESC, product_category
LIMIT 25
