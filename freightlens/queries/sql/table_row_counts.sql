-- The number of rows of each source table.
SELECT *
FROM (
    VALUES
        ('customers', (SELECT count(*) FROM customers)),
        ('sellers', (SELECT count(*) FROM sellers)),
        ('product_categories', (SELECT count(*) FROM product_categories)),
        ('products', (SELECT count(*) FROM products)),
        ('shop_orders', (SELECT count(*) FROM shop_orders)),
        ('order_items', (SELECT count(*) FROM order_items)),
        ('order_payments', (SELECT count(*) FROM order_payments)),
        ('order_reviews', (SELECT count(*) FROM order_reviews)),
        ('geolocation', (SELECT count(*) FROM geolocation))
) AS counts(table_name, row_count)
