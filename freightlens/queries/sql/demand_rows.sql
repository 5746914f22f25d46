-- Active, paid order rows with their customer.
SELECT *, customer_state AS state
FROM {paid_order_rows}
JOIN customers USING (customer_id)
WHERE active
