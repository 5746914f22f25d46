-- Volume, lateness and lead times per pair of states.
WITH lanes AS (
    SELECT DISTINCT seller_state, customer_state, order_id, overdue, lead_days
    FROM {order_rows}
    JOIN customers USING (customer_id)
    JOIN order_items USING (order_id)
    JOIN sellers USING (seller_id)
    WHERE completed
)
SELECT
    seller_state,
    customer_state,
    count(*) AS total_orders,
    count(*) FILTER (overdue) AS late_orders,
    avg(lead_days) AS avg_lead_time_days,
    quantile_cont(lead_days, 0.5) AS median_lead_time_days,
    quantile_cont(lead_days, 0.9) AS p90_lead_time_days
FROM lanes
GROUP BY 1, 2
