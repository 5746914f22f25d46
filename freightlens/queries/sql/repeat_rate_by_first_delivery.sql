-- The buyers who ordered again within 180 days, by how their first delivery went.
WITH purchases AS (
    SELECT
        *,
        min(order_date) OVER (PARTITION BY customer_unique_id) AS first_day,
        max(order_date) OVER () AS last_day
    FROM {order_rows}
    JOIN customers USING (customer_id)
    WHERE active AND order_date IS NOT NULL
),
buyers AS (
    SELECT
        date_trunc('month', first_day)::DATE AS first_month,
        bool_or(overdue) FILTER (delivered AND order_date = first_day) AS first_was_late,
        bool_or(order_date - first_day BETWEEN 1 AND 180) AS came_back
    FROM purchases
    WHERE last_day - first_day >= 180
    GROUP BY customer_unique_id, first_day
)
SELECT
    first_month,
    first_was_late,
    count(*) AS buyers,
    count(*) FILTER (came_back) AS returning_buyers,
    round((100 * returning_buyers / count(*))::DECIMAL(38, 10), 2)::DOUBLE AS repeat_rate_pct
FROM buyers
GROUP BY 1, 2
