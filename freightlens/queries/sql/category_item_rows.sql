-- Item rows of known products, with their category.
SELECT
    order_items.*,
    product_weight_g,
    coalesce(category_name_english, product_category_name, 'Uncategorized') AS category
FROM order_items
JOIN products USING (product_id)
LEFT JOIN product_categories ON category_name_portuguese = product_category_name
