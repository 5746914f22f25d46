-- Items without a known seller.
SELECT count(*) AS items_missing_seller
FROM order_items
ANTI JOIN sellers USING (seller_id)
