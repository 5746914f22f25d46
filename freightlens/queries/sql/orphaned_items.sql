-- Items without a known order.
SELECT count(*) AS orphaned_items
FROM order_items
ANTI JOIN shop_orders USING (order_id)
