-- Each category's days from its first sale to its last, filled with zeros.
WITH mart AS {mart_category_daily},
calendar AS (
    SELECT
        category,
        unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
            AS order_date
    FROM mart
    GROUP BY category
)
SELECT
    category,
    order_date,
    coalesce(daily_orders, 0) AS daily_orders,
    coalesce(daily_revenue, 0) AS daily_revenue
FROM calendar
LEFT JOIN mart USING (category, order_date)
