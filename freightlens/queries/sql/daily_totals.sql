-- Orders and revenue over all categories for every day.
WITH mart AS {mart_category_daily},
calendar AS (
    SELECT
        unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
            AS order_date
    FROM mart
)
SELECT
    order_date,
    coalesce(sum(mart.daily_orders), 0)::BIGINT AS daily_orders,
    round(coalesce(sum(mart.daily_revenue), 0), 2) AS daily_revenue
FROM calendar
LEFT JOIN mart USING (order_date)
GROUP BY 1
