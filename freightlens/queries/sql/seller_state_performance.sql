-- Sellers, revenue, reviews and punctuality per seller state.
SELECT
    seller_state,
    count(DISTINCT seller_id) AS seller_count,
    count(DISTINCT order_id) AS total_orders,
    sum(price + freight_value)::DOUBLE AS total_revenue,
    round(avg(review_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_review_score,
    round(
        (100 * count(DISTINCT order_id) FILTER (punctual)
            / nullif(count(DISTINCT order_id) FILTER (delivered), 0))::DECIMAL(38, 10),
        2
    )::DOUBLE AS state_on_time_rate_pct
FROM {seller_review_rows}
GROUP BY 1
