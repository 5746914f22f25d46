-- The daily totals with the parts of each date.
SELECT
    *,
    isodow(order_date) - 1 AS day_of_week,
    (day_of_week >= 5)::BIGINT AS is_weekend,
    month(order_date) AS month,
    day(order_date) AS day_of_month,
    week(order_date) AS week_of_year
FROM {daily_totals}
