-- Monthly figures with each paid order counted once.
WITH months AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        count(*) AS total_orders,
        round(sum(paid_total), 2) AS total_revenue,
        avg(paid_total) AS avg_order_value,
        avg(avg_review_score) AS avg_review_score,
        avg(lead_time_days) AS avg_lead_time_days
    FROM {order_facts}
    SEMI JOIN order_payments USING (order_id)
    GROUP BY 1
)
SELECT months.*, round(mart.total_revenue - months.total_revenue, 2) AS overstated_revenue
FROM months
JOIN {mart_exec_kpis} AS mart USING (order_month)
