-- The 90 days after each category's last sale.
SELECT category, last_date + unnest(generate_series(1, 90))::INTEGER AS order_date
FROM (SELECT category, max(order_date) AS last_date FROM {mart_category_daily} GROUP BY 1)
