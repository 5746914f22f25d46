-- Orders per status, with the days until approval or delivery.
WITH spans AS (
    SELECT
        order_status,
        CASE order_status
            WHEN 'approved' THEN order_approved_at - order_purchase_timestamp
            WHEN 'delivered' THEN order_delivered_customer_date - order_approved_at
        END AS span
    FROM shop_orders
)
SELECT
    order_status,
    count(*) AS order_count,
    round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(38, 10), 2)::DOUBLE
        AS pct_of_all_orders,
    round(avg(epoch(span) / 86400)::DECIMAL(38, 10), 1)::DOUBLE AS avg_days_in_status
FROM spans
GROUP BY order_status
