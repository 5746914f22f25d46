-- Revenue per order in each region.
SELECT
    region,
    sum(m.total_orders)::BIGINT AS total_orders,
    round(sum(m.total_revenue), 2) AS total_revenue,
    sum(m.total_revenue) / sum(m.total_orders) AS avg_order_value
FROM {mart_regional_demand} AS m
GROUP BY 1
