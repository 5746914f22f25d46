-- The daily mart as text, with ISO dates and money to the cent.
SELECT
    strftime(order_date, '%Y-%m-%d') AS order_date,
    category,
    daily_orders::TEXT AS daily_orders,
    daily_revenue::DECIMAL(38, 2)::TEXT AS daily_revenue
FROM {mart_category_daily}
