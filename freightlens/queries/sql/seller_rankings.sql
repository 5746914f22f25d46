-- Sellers scored for the dashboards, within each month and over all months.
WITH measured AS (
    SELECT
        grouping(order_month) = 1 AS all_months,
        order_month,
        seller_id,
        seller_city,
        seller_state,
        count(DISTINCT order_id) AS total_orders,
        sum(price + freight_value)::DOUBLE AS total_revenue,
        round(avg(price)::DECIMAL(38, 10), 2)::DOUBLE AS avg_item_price,
        round(
            (100 * count(DISTINCT order_id) FILTER (punctual)
                / nullif(count(DISTINCT order_id) FILTER (delivered), 0))::DECIMAL(38, 10),
            2
        )::DOUBLE AS on_time_rate_pct,
        round(avg(lead_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
        round(avg(review_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_review_score,
        count(review_id) AS total_reviews
    FROM {seller_review_rows}
    GROUP BY seller_id, seller_city, seller_state, ROLLUP (order_month)
    HAVING total_orders >= 5
),
parts AS (
    SELECT
        *,
        0.4 * coalesce(on_time_rate_pct, 0) + 7.5 * (coalesce(avg_review_score, 0) - 1) AS service,
        total_revenue - min(total_revenue) OVER field AS ahead,
        max(total_revenue) OVER field - min(total_revenue) OVER field AS spread
    FROM measured
    WINDOW field AS (PARTITION BY all_months, order_month)
)
SELECT
    * EXCLUDE (service, ahead, spread),
    round((service + 30 * ahead / nullif(spread, 0))::DECIMAL(38, 10), 2)::DOUBLE
        AS composite_score,
    CASE
        WHEN total_orders >= 200 THEN 'High Volume'
        WHEN total_orders >= 50 THEN 'Mid Volume'
        ELSE 'Low Volume'
    END AS volume_tier,
    rank() OVER (PARTITION BY all_months, order_month ORDER BY composite_score DESC NULLS FIRST)
        AS performance_rank
FROM parts
