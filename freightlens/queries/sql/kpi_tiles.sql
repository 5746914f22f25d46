-- Headline figures, with the monthly rates weighted by their orders.
SELECT
    coalesce(sum(m.total_orders), 0)::BIGINT AS total_orders,
    round(sum(m.total_revenue), 2) AS total_revenue,
    sum(m.fulfillment_rate_pct * m.total_orders) / sum(m.total_orders) AS fulfillment_rate_pct,
    sum(m.on_time_delivery_rate_pct * delivered_orders) / nullif(sum(delivered_orders), 0)
        AS on_time_delivery_rate_pct,
    sum(m.avg_lead_time_days * delivered_orders)
        / nullif(sum(delivered_orders) FILTER (m.avg_lead_time_days IS NOT NULL), 0)
        AS avg_lead_time_days
FROM {mart_exec_kpis} AS m
