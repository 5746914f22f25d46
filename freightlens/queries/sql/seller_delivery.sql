-- On-time rate and lead time per seller.
SELECT
    seller_id,
    count(DISTINCT order_id) AS delivered_orders,
    count(DISTINCT order_id) FILTER (punctual) AS on_time_orders,
    round((100 * on_time_orders / delivered_orders)::DECIMAL(38, 10), 2)::DOUBLE
        AS on_time_rate_pct,
    round(avg(lead_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days
FROM order_items
JOIN {order_rows} USING (order_id)
WHERE delivered
GROUP BY 1
