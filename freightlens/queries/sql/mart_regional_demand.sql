-- The regional mart.
SELECT
    state,
    coalesce(known_region, 'Other') AS region,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_unique_id) AS unique_customers,
    sum(paid)::DOUBLE AS total_revenue,
    round(avg(paid)::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value,
    round(
        (100 * count(DISTINCT order_id) FILTER (overdue)
            / nullif(count(DISTINCT order_id) FILTER (delivered), 0))::DECIMAL(38, 10),
        2
    )::DOUBLE AS late_delivery_rate_pct,
    round(avg(lead_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
    round(avg(review_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_review_score
FROM {demand_rows}
LEFT JOIN order_reviews USING (order_id)
LEFT JOIN {states} USING (state)
GROUP BY 1, 2
