-- The 25 sizeable categories that are least often on time.
SELECT
    category,
    count(DISTINCT order_id) AS total_orders,
    round(avg(lead_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
    round(
        (100 * count(DISTINCT order_id) FILTER (punctual)
            / nullif(count(DISTINCT order_id) FILTER (delivered), 0))::DECIMAL(38, 10),
        2
    )::DOUBLE AS on_time_rate_pct,
    round(avg(review_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_review_score,
    count(review_id) AS review_count
FROM {category_item_rows}
JOIN {order_rows} USING (order_id)
LEFT JOIN order_reviews USING (order_id)
WHERE order_status IN ('delivered', 'shipped', 'invoiced')
GROUP BY 1
HAVING total_orders >= 100
ORDER BY on_time_rate_pct NULLS LAST, category
LIMIT 25
