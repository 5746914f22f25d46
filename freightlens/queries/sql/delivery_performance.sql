-- How many completed orders were late or on time, and by how many days.
SELECT
    count(*) AS total_delivered,
    count(*) FILTER (punctual) AS on_time,
    count(*) FILTER (overdue) AS late,
    round((100 * late / nullif(total_delivered, 0))::DECIMAL(38, 10), 2)::DOUBLE AS late_rate_pct,
    round((avg(days_late) FILTER (overdue))::DECIMAL(38, 10), 1)::DOUBLE AS avg_days_late,
    round((avg(-days_late) FILTER (punctual))::DECIMAL(38, 10), 1)::DOUBLE AS avg_days_early
FROM {order_rows}
WHERE completed
