-- The 30 best sellers and their mean score.
WITH shown AS (
    SELECT seller_id, composite_score, volume_tier, performance_rank
    FROM {mart_seller_scorecard}
    ORDER BY composite_score DESC NULLS FIRST, seller_id
    LIMIT 30
)
SELECT *, avg(composite_score) OVER () AS avg_composite_score
FROM shown
