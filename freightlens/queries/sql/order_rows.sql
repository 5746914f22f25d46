-- Every order row with the business terms that the reports share.
SELECT
    *,
    order_purchase_timestamp::DATE AS order_date,
    date_trunc('month', order_date)::DATE AS order_month,
    order_status = 'delivered' AS delivered,
    delivered AND order_delivered_customer_date IS NOT NULL AS completed,
    order_status NOT IN ('canceled', 'unavailable') AS active,
    order_delivered_customer_date::DATE - order_estimated_delivery_date AS days_late,
    days_late <= 0 AS punctual,
    days_late > 0 AS overdue,
    epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS lead_days
FROM shop_orders
