-- Each order's periods of unchanged status.
WITH starts AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM order_updates)
    WINDOW history AS (PARTITION BY order_id ORDER BY changed_at, update_id)
    QUALIFY row_number() OVER history = 1
        OR order_status IS DISTINCT FROM lag(order_status) OVER history
)
SELECT
    order_id,
    row_number() OVER periods AS period_no,
    order_status,
    changed_at AS valid_from,
    lead(changed_at) OVER periods AS valid_to,
    valid_to IS NULL AS is_current,
    epoch(valid_to - changed_at) / 86400 AS days_in_status
FROM starts
WINDOW periods AS (PARTITION BY order_id ORDER BY changed_at, update_id)
