-- The least shift of the promised dates that puts 95% of each state's orders on time.
WITH outcomes AS (
    SELECT DISTINCT order_id, customer_state, days_late, punctual
    FROM {order_rows}
    JOIN customers USING (customer_id)
    WHERE delivered AND days_late IS NOT NULL
)
SELECT
    customer_state,
    count(*) AS total_orders,
    round((100 * avg(punctual::INTEGER))::DECIMAL(38, 10), 2)::DOUBLE AS on_time_rate_pct,
    list(days_late ORDER BY days_late)[(95 * count(*) + 99) // 100] AS days_to_add
FROM outcomes
GROUP BY 1
