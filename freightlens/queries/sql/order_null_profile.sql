-- Missing dates of the orders.
SELECT
    count(*) AS total_orders,
    total_orders - count(order_purchase_timestamp) AS null_purchase_ts,
    total_orders - count(order_approved_at) AS null_approved_at,
    total_orders - count(order_carrier_delivery_date) AS null_carrier_date,
    total_orders - count(order_delivered_customer_date) AS null_delivered_date,
    total_orders - count(order_estimated_delivery_date) AS null_estimated_date,
    round((100 * null_delivered_date / nullif(total_orders, 0))::DECIMAL(38, 10), 2)::DOUBLE
        AS pct_undelivered
FROM shop_orders
