-- The daily totals with their distance from the 7-day mean.
WITH weeks AS (
    SELECT
        *,
        nullif(sum(daily_orders) OVER last_week, 0) AS week_orders,
        daily_orders * count(*) OVER last_week - week_orders AS excess
    FROM {daily_totals}
    WINDOW last_week AS (ORDER BY order_date ROWS 6 PRECEDING)
)
SELECT
    * EXCLUDE (week_orders, excess),
    coalesce(excess / week_orders, 0) AS deviation_from_7d,
    coalesce(daily_revenue / nullif(daily_orders, 0), 0) AS avg_order_value,
    coalesce(round_even(1000 * excess / week_orders, 0)::BIGINT / 10, 0) AS deviation_pct
FROM weeks
