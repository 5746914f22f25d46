-- The span of the purchases.
SELECT
    min(order_date) AS earliest_order,
    max(order_date) AS latest_order,
    count(DISTINCT order_month) AS months_covered
FROM {order_rows}
