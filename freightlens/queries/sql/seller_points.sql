-- Sellers with five orders or more, with the unrounded parts of their score.
SELECT
    sales.* EXCLUDE (avg_freight_value),
    coalesce(d.on_time_rate_pct, 0) AS on_time_rate_pct,
    coalesce(d.avg_lead_time_days, 0) AS avg_lead_time_days,
    coalesce(r.avg_review_score, 0) AS avg_review_score,
    coalesce(r.total_reviews, 0) AS total_reviews,
    100 * (total_revenue - min(total_revenue) OVER field)
        / nullif(max(total_revenue) OVER field - min(total_revenue) OVER field, 0)
            AS revenue_points,
    25 * (coalesce(r.avg_review_score, 0) - 1) AS review_points
FROM {seller_sales} AS sales
LEFT JOIN {seller_delivery} AS d USING (seller_id)
LEFT JOIN {seller_reviews} AS r USING (seller_id)
WHERE total_orders >= 5
WINDOW field AS ()
