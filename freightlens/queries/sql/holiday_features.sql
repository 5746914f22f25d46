-- The daily mart with the holiday of each day.
SELECT *
FROM {mart_category_daily}
LEFT JOIN {holiday_days} USING (order_date)
