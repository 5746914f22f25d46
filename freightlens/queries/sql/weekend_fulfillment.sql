-- Weekend purchases beside weekday ones.
SELECT
    if(isodow(order_date) >= 6, 'Weekend', 'Weekday') AS day_type,
    count(*) AS order_count,
    round(avg(lead_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
    round(
        (100 * count(*) FILTER (punctual)
            / nullif(count(*) FILTER (delivered), 0))::DECIMAL(38, 10),
        2
    )::DOUBLE AS on_time_rate_pct
FROM {order_rows}
GROUP BY 1
