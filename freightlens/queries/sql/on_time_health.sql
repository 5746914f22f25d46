-- A grade for each month's on-time rate.
SELECT
    order_month,
    on_time_delivery_rate_pct,
    avg_lead_time_days,
    CASE
        WHEN on_time_delivery_rate_pct >= 90 THEN 'On Track'
        WHEN on_time_delivery_rate_pct >= 75 THEN 'At Risk'
        ELSE 'Critical'
    END AS health
FROM {mart_exec_kpis}
