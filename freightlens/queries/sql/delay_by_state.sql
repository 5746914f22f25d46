-- Lead time and lateness per customer state.
SELECT
    customer_state,
    count(DISTINCT order_id) AS total_orders,
    round(avg(lead_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
    round(
        (100 * count(DISTINCT order_id) FILTER (overdue) / total_orders)::DECIMAL(38, 10), 2
    )::DOUBLE AS late_rate_pct,
    round(avg(if(overdue, days_late, 0))::DECIMAL(38, 10), 1)::DOUBLE
        AS avg_days_late_for_late_orders
FROM {order_rows}
JOIN customers USING (customer_id)
WHERE completed
GROUP BY 1
