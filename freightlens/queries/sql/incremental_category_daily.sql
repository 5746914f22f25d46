-- The daily mart after the changes; untouched orders keep their copies.
WITH changed AS (
    SELECT * EXCLUDE (update_id, changed_at) FROM {upsert_orders} WHERE update_id IS NOT NULL
    UNION ALL
    SELECT * FROM shop_orders ANTI JOIN order_updates USING (order_id)
)
SELECT
    order_purchase_timestamp::DATE AS order_date,
    category,
    count(DISTINCT order_id) AS daily_orders,
    sum(price)::DOUBLE AS daily_revenue
FROM changed
JOIN {category_item_rows} USING (order_id)
WHERE order_status NOT IN ('canceled', 'unavailable') AND order_date IS NOT NULL
GROUP BY 1, 2
