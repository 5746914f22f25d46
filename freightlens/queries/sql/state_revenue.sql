-- Orders, buyers, revenue and order values per state.
SELECT
    state,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_unique_id) AS unique_customers,
    sum(paid)::DOUBLE AS total_revenue,
    round(avg(paid)::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value,
    round(median(paid::DOUBLE)::DECIMAL(38, 10), 2)::DOUBLE AS median_order_value,
    round((100 * sum(paid) / nullif(sum(sum(paid)) OVER (), 0))::DECIMAL(38, 10), 2)::DOUBLE
        AS pct_of_total_revenue
FROM {demand_rows}
GROUP BY 1
