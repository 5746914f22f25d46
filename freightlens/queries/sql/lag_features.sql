-- The daily totals with the orders of a day and a week before.
SELECT
    *,
    lag(daily_orders, 1, 0) OVER (ORDER BY order_date) AS lag_1d,
    lag(daily_orders, 7, 0) OVER (ORDER BY order_date) AS lag_7d
FROM {daily_totals}
