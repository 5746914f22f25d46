-- The number and share of orders in each status.
SELECT order_status, order_count, pct_of_all_orders AS pct_of_total
FROM {status_funnel}
