WITH aged AS (
    SELECT customer_state, date_trunc('month', order_purchase_timestamp)::DATE AS order_month,
        coalesce(order_delivered_customer_date::DATE <= today, false) AS arrived,
        CASE WHEN arrived THEN order_delivered_customer_date::DATE ELSE today END
            - order_purchase_timestamp::DATE AS age_days
    FROM (SELECT DISTINCT *, (max(order_purchase_timestamp) OVER ())::DATE AS today FROM shop_orders)
    JOIN customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
        AND (order_delivered_customer_date < order_purchase_timestamp) IS NOT TRUE
        AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
),
counted AS (
    SELECT customer_state, order_month, age_days,
        count(*) FILTER (arrived) AS arrived_orders, count(*) FILTER (NOT arrived) AS open_orders,
        (sum(count(*)) OVER (PARTITION BY customer_state, order_month ORDER BY age_days DESC))::BIGINT
            AS at_risk
    FROM aged
    GROUP BY 1, 2, 3
)
SELECT *, 1 - product(1 - arrived_orders / at_risk)
    OVER (PARTITION BY customer_state, order_month ORDER BY age_days) AS arrived_share
FROM counted
