-- Order rows that have a payment, with the order's value.
SELECT *
FROM {order_rows}
JOIN (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY ALL) USING (order_id)
