-- Monthly orders, revenue and order growth per state.
WITH months AS (
    SELECT state, order_month, count(DISTINCT order_id) AS monthly_orders, sum(paid) AS revenue
    FROM {demand_rows}
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (revenue),
    revenue::DOUBLE AS monthly_revenue,
    round(
        (100 * monthly_orders / lag(monthly_orders) OVER history - 100)::DECIMAL(38, 10), 2
    )::DOUBLE AS mom_growth_pct
FROM months
WINDOW history AS (PARTITION BY state ORDER BY order_month NULLS LAST)
