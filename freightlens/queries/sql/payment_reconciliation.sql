-- Orders whose payments differ from their items plus freight.
WITH charging AS (
    SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS charged
    FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY 1
),
paying AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS paid
    FROM (SELECT DISTINCT * FROM order_payments)
    GROUP BY 1
)
SELECT
    order_id,
    coalesce(charged, 0)::DOUBLE AS items_total,
    coalesce(paid, 0)::DOUBLE AS paid_total,
    (coalesce(paid, 0) - coalesce(charged, 0))::DOUBLE AS difference,
    CASE
        WHEN charged IS NULL THEN 'no_items'
        WHEN paid IS NULL THEN 'no_payment'
        WHEN paid > charged THEN 'overpaid'
        ELSE 'underpaid'
    END AS finding
FROM charging
FULL JOIN paying USING (order_id)
WHERE charged IS DISTINCT FROM paid
