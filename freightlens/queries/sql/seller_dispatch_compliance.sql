-- Missed hand-off deadlines per seller.
WITH shipments AS (
    SELECT
        seller_id,
        bool_or(overdue) AS overdue,
        epoch(max(order_carrier_delivery_date) - max(shipping_limit_date)) / 3600 AS hours_past
    FROM order_items
    JOIN {order_rows} USING (order_id)
    GROUP BY seller_id, order_id
)
SELECT
    seller_id,
    count(*) AS shipments,
    count(*) FILTER (hours_past > 0) AS missed_shipments,
    count(*) FILTER (overdue) AS late_shipments,
    count(*) FILTER (hours_past > 0 AND overdue) AS missed_and_late,
    avg(hours_past) FILTER (hours_past > 0) AS avg_hours_overdue
FROM shipments
WHERE seller_id IS NOT NULL AND hours_past IS NOT NULL
GROUP BY 1
