WITH taken AS (
    SELECT product_id, price, date_trunc('month', order_purchase_timestamp) AS month
    FROM (SELECT DISTINCT * FROM order_items)
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN products USING (product_id)
    WHERE order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
),
sold AS (
    SELECT product_id, count(*) AS units, coalesce(sum(price) FILTER (price > 0), 0) AS revenue,
        generate_series(min(month), (SELECT max(month) FROM taken), INTERVAL 1 MONTH) AS calendar
    FROM taken
    GROUP BY 1
),
monthly AS (
    SELECT product_id, count(taken.month) AS units
    FROM (SELECT product_id, unnest(calendar) AS month FROM sold)
    LEFT JOIN taken USING (product_id, month)
    GROUP BY product_id, month
),
measured AS (
    SELECT *, (sum(revenue) OVER (ORDER BY revenue DESC) - sum(revenue) OVER (PARTITION BY revenue))
        / nullif(sum(revenue) OVER (), 0) AS share_before
    FROM sold JOIN (
        SELECT product_id, count(*) AS months, stddev_pop(units) / avg(units) AS demand_variation
        FROM monthly GROUP BY 1
    ) USING (product_id)
)
SELECT product_id, units, revenue::DOUBLE AS revenue, share_before,
    CASE WHEN round(share_before, 13) < 0.8 THEN 'A' WHEN round(share_before, 13) < 0.95 THEN 'B'
        ELSE 'C' END AS value_class,
    months, demand_variation,
    CASE WHEN round(demand_variation, 12) <= 0.5 THEN 'X'
        WHEN round(demand_variation, 12) <= 1 THEN 'Y' ELSE 'Z' END AS steadiness_class
FROM measured
