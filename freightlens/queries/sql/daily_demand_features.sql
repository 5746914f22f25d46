-- The daily totals with all features.
SELECT *
FROM {calendar_features}
JOIN (SELECT * EXCLUDE (daily_orders, daily_revenue) FROM {rolling_features}) USING (order_date)
JOIN (SELECT * EXCLUDE (daily_orders, daily_revenue) FROM {lag_features}) USING (order_date)
JOIN (SELECT * EXCLUDE (daily_orders, daily_revenue) FROM {deviation_features}) USING (order_date)
