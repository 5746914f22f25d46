-- Seller scores and ranks within each month.
SELECT
    order_month,
    seller_id,
    total_orders,
    total_revenue,
    on_time_rate_pct,
    avg_review_score,
    composite_score,
    performance_rank,
    round(composite_score - lag(composite_score) OVER career, 2) AS score_change
FROM {seller_rankings}
WHERE order_month IS NOT NULL
WINDOW career AS (PARTITION BY seller_id ORDER BY order_month)
