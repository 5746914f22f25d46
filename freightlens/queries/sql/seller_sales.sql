-- Orders, products, revenue and mean prices per known seller.
SELECT
    seller_id,
    seller_city,
    seller_state,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT product_id) AS unique_products,
    sum(price + freight_value)::DOUBLE AS total_revenue,
    round(avg(price)::DECIMAL(38, 10), 2)::DOUBLE AS avg_item_price,
    round(avg(freight_value)::DECIMAL(38, 10), 2)::DOUBLE AS avg_freight_value
FROM order_items
JOIN sellers USING (seller_id)
GROUP BY 1, 2, 3
