-- Completed orders per lead time range.
SELECT
    CASE
        WHEN lead_days <= 3 THEN '0-3 days'
        WHEN lead_days <= 7 THEN '4-7 days'
        WHEN lead_days <= 14 THEN '8-14 days'
        WHEN lead_days <= 21 THEN '15-21 days'
        WHEN lead_days <= 30 THEN '22-30 days'
        ELSE '30+ days'
    END AS lead_time_bucket,
    count(*) AS order_count,
    round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 10), 2)::DOUBLE AS pct_of_delivered
FROM {order_rows}
WHERE completed
GROUP BY 1
