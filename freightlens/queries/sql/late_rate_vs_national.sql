-- Each state's late rate beside the mean of all states.
SELECT state, late_delivery_rate_pct, avg(late_delivery_rate_pct) OVER () AS national_avg_pct
FROM {mart_regional_demand}
