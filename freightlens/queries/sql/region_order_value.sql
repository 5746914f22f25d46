-- Order value and revenue per state, with its region.
SELECT
    coalesce(known_region, 'Other') AS region,
    state,
    count(DISTINCT order_id) AS total_orders,
    round(avg(paid)::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value,
    sum(paid)::DOUBLE AS total_revenue
FROM {demand_rows}
LEFT JOIN {states} USING (state)
GROUP BY 1, 2
