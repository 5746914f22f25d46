-- Valid review scores per day of delay.
WITH pairs AS (
    SELECT DISTINCT order_id, review_id, review_score, days_late
    FROM {order_rows}
    JOIN order_reviews USING (order_id)
    WHERE completed AND days_late IS NOT NULL AND review_score BETWEEN 1 AND 5
)
SELECT
    days_late,
    count(DISTINCT order_id) AS reviewed_orders,
    count(*) AS review_count,
    avg(review_score) AS avg_review_score,
    count(*) FILTER (review_score <= 2) AS poor_reviews
FROM pairs
GROUP BY 1
