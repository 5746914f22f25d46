-- The columns of the daily mart that the forecast reads.
SELECT order_date, category, daily_orders
FROM {mart_category_daily}
