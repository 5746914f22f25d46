-- Volume, on-time rate and lead time per purchase month.
SELECT
    order_month,
    count(*) AS total_orders,
    count(*) FILTER (delivered) AS delivered_orders,
    count(*) FILTER (punctual) AS on_time_orders,
    round((100 * on_time_orders / nullif(delivered_orders, 0))::DECIMAL(38, 10), 2)::DOUBLE
        AS on_time_rate_pct,
    round(avg(lead_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
    count(*) - lag(count(*)) OVER (ORDER BY order_month NULLS LAST) AS mom_order_volume_change
FROM {order_rows}
GROUP BY order_month
