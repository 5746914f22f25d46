-- Punctuality and speed of the delivered orders.
WITH spans AS (
    SELECT
        *,
        epoch(order_approved_at - order_purchase_timestamp) / 3600 AS approval_hours,
        epoch(order_estimated_delivery_date::TIMESTAMP - order_delivered_customer_date) / 86400
            AS days_early
    FROM {order_rows}
    WHERE delivered
)
SELECT
    count(*) AS total_orders,
    count(*) FILTER (punctual) AS delivered_on_time,
    round(
        (100 * delivered_on_time
            / nullif(count(order_delivered_customer_date), 0))::DECIMAL(38, 10),
        2
    )::DOUBLE AS on_time_delivery_rate_pct,
    round(avg(lead_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
    round(avg(approval_hours)::DECIMAL(38, 10), 1)::DOUBLE AS avg_approval_lag_hours,
    round(avg(days_early)::DECIMAL(38, 10), 1)::DOUBLE AS avg_days_early_positive_late_negative
FROM spans
