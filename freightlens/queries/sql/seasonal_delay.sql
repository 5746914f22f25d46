-- Lead time and lateness per purchase month.
SELECT
    strftime(order_month, '%Y-%m') AS purchase_month,
    month(order_month) AS month_num,
    rpad(monthname(order_month), 9, ' ') AS month_name,
    count(DISTINCT order_id) AS orders_placed,
    round(avg(lead_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
    round(
        (100 * count(DISTINCT order_id) FILTER (overdue) / orders_placed)::DECIMAL(38, 10), 2
    )::DOUBLE AS late_rate_pct
FROM {order_rows}
WHERE completed
GROUP BY order_month
