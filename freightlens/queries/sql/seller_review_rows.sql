-- Items of known sellers and orders, repeated for each review of the order.
SELECT *
FROM order_items
JOIN sellers USING (seller_id)
JOIN {order_rows} USING (order_id)
LEFT JOIN order_reviews USING (order_id)
