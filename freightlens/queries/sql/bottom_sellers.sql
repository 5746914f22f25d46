-- The ten worst sellers and their main problems.
SELECT
    * EXCLUDE (total_revenue),
    CASE
        WHEN on_time_rate_pct < 70 THEN 'Poor Delivery'
        WHEN avg_review_score < 3 THEN 'Poor Reviews'
        ELSE 'Low Revenue'
    END AS primary_issue
FROM {seller_league}
ORDER BY composite_score NULLS LAST, seller_id
LIMIT 10
