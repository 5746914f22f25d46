-- The daily totals with trailing means and deviation.
SELECT
    *,
    avg(daily_orders) OVER last_week AS rolling_7d_avg,
    avg(daily_orders) OVER (ORDER BY order_date ROWS 29 PRECEDING) AS rolling_30d_avg,
    coalesce(stddev_samp(daily_orders) OVER last_week, 0) AS rolling_7d_std
FROM {daily_totals}
WINDOW last_week AS (ORDER BY order_date ROWS 6 PRECEDING)
