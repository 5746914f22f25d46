-- All scored sellers, with the score made of rounded parts.
WITH scored AS (
    SELECT
        * EXCLUDE (revenue_points, review_points),
        round(revenue_points::DECIMAL(38, 10), 2)::DOUBLE AS revenue_score_normalized,
        round(review_points::DECIMAL(38, 10), 2)::DOUBLE AS review_score_normalized,
        round(
            (0.4 * on_time_rate_pct + 0.3 * (review_points + revenue_score_normalized))
                ::DECIMAL(38, 10),
            2
        )::DOUBLE AS composite_score,
        CASE
            WHEN total_orders >= 200 THEN 'High Volume'
            WHEN total_orders >= 50 THEN 'Mid Volume'
            ELSE 'Low Volume'
        END AS volume_tier
    FROM {seller_points}
)
SELECT *, rank() OVER (ORDER BY composite_score DESC NULLS FIRST) AS performance_rank
FROM scored
