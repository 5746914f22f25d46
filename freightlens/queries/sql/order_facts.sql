-- One wide row per order.
WITH baskets AS (
    SELECT
        order_id,
        count(*) AS items,
        count(DISTINCT seller_id) AS vendors,
        sum(price + freight_value) AS charged
    FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY 1
),
paying AS (
    SELECT order_id, sum(payment_value) AS paid
    FROM (SELECT DISTINCT * FROM order_payments)
    GROUP BY 1
),
opinions AS (
    SELECT order_id, count(*) AS reviews, avg(review_score) AS score
    FROM (SELECT DISTINCT * FROM order_reviews)
    GROUP BY 1
)
SELECT DISTINCT
    order_id,
    order_date,
    order_status,
    customer_unique_id,
    customer_state,
    coalesce(items, 0) AS item_count,
    coalesce(vendors, 0) AS seller_count,
    charged::DOUBLE AS items_total,
    paid::DOUBLE AS paid_total,
    coalesce(reviews, 0) AS review_count,
    score AS avg_review_score,
    lead_days AS lead_time_days,
    overdue AS is_late
FROM {order_rows}
LEFT JOIN customers USING (customer_id)
LEFT JOIN baskets USING (order_id)
LEFT JOIN paying USING (order_id)
LEFT JOIN opinions USING (order_id)
