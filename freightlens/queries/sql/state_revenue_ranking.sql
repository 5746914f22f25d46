-- States ranked by revenue.
SELECT
    state,
    state_name,
    region,
    total_revenue,
    rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS revenue_rank
FROM {regional_state_names}
