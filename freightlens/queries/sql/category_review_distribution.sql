-- The share of each star rating per category.
SELECT
    category,
    count(*) AS total_reviews,
    round((100 * count(*) FILTER (review_score = 1) / count(*))::DECIMAL(38, 10), 1)::DOUBLE
        AS pct_1_star,
    round((100 * count(*) FILTER (review_score = 2) / count(*))::DECIMAL(38, 10), 1)::DOUBLE
        AS pct_2_star,
    round((100 * count(*) FILTER (review_score = 3) / count(*))::DECIMAL(38, 10), 1)::DOUBLE
        AS pct_3_star,
    round((100 * count(*) FILTER (review_score = 4) / count(*))::DECIMAL(38, 10), 1)::DOUBLE
        AS pct_4_star,
    round((100 * count(*) FILTER (review_score = 5) / count(*))::DECIMAL(38, 10), 1)::DOUBLE
        AS pct_5_star,
    round(avg(review_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_score
FROM {category_item_rows}
JOIN {order_rows} USING (order_id)
JOIN order_reviews USING (order_id)
WHERE active
GROUP BY 1
HAVING total_reviews >= 50
