-- The gap-free series that have at least 180 days.
SELECT category, order_date, daily_orders AS actual_orders
FROM {densify_series}
QUALIFY count(*) OVER (PARTITION BY category) >= 180
