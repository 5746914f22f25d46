-- Lead time, lateness and freight per weight class.
SELECT
    CASE
        WHEN product_weight_g < 200 THEN 'Ultra Light (<200g)'
        WHEN product_weight_g < 1000 THEN 'Light (200g-1kg)'
        WHEN product_weight_g < 5000 THEN 'Medium (1kg-5kg)'
        WHEN product_weight_g < 15000 THEN 'Heavy (5kg-15kg)'
        ELSE 'Very Heavy (15kg+)'
    END AS weight_bucket,
    count(DISTINCT order_id) AS order_count,
    round(avg(lead_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_lead_time_days,
    round(
        (100 * count(DISTINCT order_id) FILTER (overdue) / order_count)::DECIMAL(38, 10), 2
    )::DOUBLE AS late_rate_pct,
    round(avg(freight_value)::DECIMAL(38, 10), 2)::DOUBLE AS avg_freight_charge
FROM {order_rows}
JOIN {category_item_rows} USING (order_id)
WHERE completed AND product_weight_g IS NOT NULL
GROUP BY 1
