-- All scored sellers, with the score made of unrounded revenue points.
SELECT
    seller_id,
    seller_city,
    seller_state,
    total_orders,
    on_time_rate_pct,
    avg_review_score,
    total_revenue,
    round(
        (0.4 * on_time_rate_pct + 0.3 * (review_points + revenue_points))::DECIMAL(38, 10), 2
    )::DOUBLE AS composite_score
FROM {seller_points}
