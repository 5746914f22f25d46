-- The 20 categories with the most revenue.
SELECT
    category,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT seller_id) AS seller_count,
    sum(price)::DOUBLE AS total_product_revenue,
    sum(freight_value)::DOUBLE AS total_freight_revenue,
    sum(price + freight_value)::DOUBLE AS total_revenue,
    round(avg(price)::DECIMAL(38, 10), 2)::DOUBLE AS avg_item_price,
    min(price)::DOUBLE AS min_price,
    max(price)::DOUBLE AS max_price,
    round((100 * total_revenue / nullif(sum(total_revenue) OVER (), 0))::DECIMAL(38, 10), 2)::DOUBLE
        AS pct_of_total_revenue
FROM {category_item_rows}
JOIN {order_rows} USING (order_id)
WHERE active
GROUP BY 1
ORDER BY total_revenue DESC NULLS FIRST, category
LIMIT 20
