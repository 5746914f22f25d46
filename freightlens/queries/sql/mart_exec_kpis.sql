-- The executive mart.
SELECT
    order_month,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (delivered) AS delivered_orders,
    count(DISTINCT order_id) FILTER (order_status = 'canceled') AS canceled_orders,
    round((100 * delivered_orders / total_orders)::DECIMAL(38, 10), 2)::DOUBLE
        AS fulfillment_rate_pct,
    round(
        (100 * count(DISTINCT order_id) FILTER (punctual)
            / nullif(delivered_orders, 0))::DECIMAL(38, 10),
        2
    )::DOUBLE AS on_time_delivery_rate_pct,
    round(avg(lead_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
    sum(paid)::DOUBLE AS total_revenue,
    round(avg(paid)::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value,
    round(avg(review_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_review_score,
    count(DISTINCT customer_id) AS unique_customers
FROM {paid_order_rows}
LEFT JOIN order_reviews USING (order_id)
WHERE order_month IS NOT NULL
GROUP BY 1
