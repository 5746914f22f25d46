-- Rows that break each rule of each table.
WITH keys AS (
    SELECT 'customers' AS table_name, [customer_id] AS parts, customer_unique_id AS also_required
    FROM customers
    UNION ALL SELECT 'sellers', [seller_id], '' FROM sellers
    UNION ALL SELECT 'product_categories', [category_name_portuguese], '' FROM product_categories
    UNION ALL SELECT 'products', [product_id], '' FROM products
    UNION ALL SELECT 'shop_orders', [order_id], '' FROM shop_orders
    UNION ALL SELECT 'order_items', [order_id, order_item_id::TEXT], '' FROM order_items
    UNION ALL SELECT 'order_payments', [order_id, payment_sequential::TEXT], '' FROM order_payments
    UNION ALL SELECT 'order_reviews', [review_id, order_id], '' FROM order_reviews
),
tables AS (
    SELECT unnest([
        'customers', 'sellers', 'product_categories', 'products',
        'shop_orders', 'order_items', 'order_payments', 'order_reviews'
    ]) AS table_name
),
checked AS (
    SELECT *, list_count(parts) = len(parts) AS filled
    FROM tables
    LEFT JOIN keys USING (table_name)
)
SELECT
    table_name,
    'not_null' AS rule,
    count(parts) FILTER (NOT filled OR also_required IS NULL) AS violations
FROM checked GROUP BY 1
UNION ALL
SELECT table_name, 'primary_key', count(*) FILTER (filled) - count(DISTINCT parts) FILTER (filled)
FROM checked GROUP BY 1
UNION ALL
SELECT 'shop_orders', 'fk_customer_id', count(customer_id)
FROM shop_orders ANTI JOIN customers USING (customer_id)
UNION ALL
SELECT 'order_items', 'fk_order_id', count(order_id)
FROM order_items ANTI JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'order_items', 'fk_product_id', count(product_id)
FROM order_items ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'order_items', 'fk_seller_id', count(seller_id)
FROM order_items ANTI JOIN sellers USING (seller_id)
UNION ALL
SELECT 'order_payments', 'fk_order_id', count(order_id)
FROM order_payments ANTI JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'order_reviews', 'fk_order_id', count(order_id)
FROM order_reviews ANTI JOIN shop_orders USING (order_id)
UNION ALL
SELECT 'order_reviews', 'score_range', count(*) FILTER (review_score NOT BETWEEN 1 AND 5)
FROM order_reviews
