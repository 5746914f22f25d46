-- Scored sellers split at the median review score and on-time rate.
SELECT
    seller_id,
    total_orders,
    avg_review_score,
    on_time_rate_pct,
    composite_score,
    round(median(avg_review_score) OVER (), 3) AS median_review_score,
    round(median(on_time_rate_pct) OVER (), 3) AS median_on_time_rate_pct,
    if(
        avg_review_score >= median_review_score,
        if(on_time_rate_pct >= median_on_time_rate_pct, 'Stars', 'Review Leaders'),
        if(on_time_rate_pct >= median_on_time_rate_pct, 'Delivery Champions', 'Needs Improvement')
    ) AS quadrant
FROM {mart_seller_scorecard}
