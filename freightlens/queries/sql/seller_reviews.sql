-- Mean score and number of item and review pairs per seller.
SELECT
    seller_id,
    round(avg(review_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_review_score,
    count(*) AS total_reviews
FROM order_items
JOIN order_reviews USING (order_id)
GROUP BY 1
