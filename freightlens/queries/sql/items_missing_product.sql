-- Items without a known product.
SELECT count(*) AS items_missing_product
FROM order_items
ANTI JOIN products USING (product_id)
