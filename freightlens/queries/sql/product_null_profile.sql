-- Missing attributes of the products.
SELECT
    count(*) AS total_products,
    total_products - count(product_category_name) AS null_category,
    total_products - count(product_weight_g) AS null_weight,
    total_products - count(product_length_cm) AS null_dimensions
FROM products
