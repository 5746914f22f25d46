-- Open orders per day and state, with each order listed on every day it is open.
WITH placed AS (
    SELECT DISTINCT o.*, customer_state AS state
    FROM {order_rows} AS o
    JOIN customers USING (customer_id)
    WHERE active AND order_date IS NOT NULL
),
spanned AS (
    SELECT *, min(order_date) OVER () AS first_day, max(order_date) OVER () AS last_day FROM placed
),
calendar AS (
    SELECT state, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS backlog_date
    FROM (SELECT DISTINCT state, first_day, last_day FROM spanned)
),
open_days AS (
    SELECT
        *,
        unnest(generate_series(
            order_date, least(order_delivered_customer_date::DATE - 1, last_day), INTERVAL 1 DAY
        ))::DATE AS open_on
    FROM spanned
)
SELECT
    calendar.state,
    backlog_date,
    count(order_id) AS open_orders,
    count(order_id) FILTER (coalesce(order_carrier_delivery_date::DATE > open_on, true))
        AS with_seller,
    count(order_id) FILTER (order_estimated_delivery_date < open_on) AS overdue_orders
FROM calendar
LEFT JOIN open_days
    ON open_on = backlog_date AND open_days.state IS NOT DISTINCT FROM calendar.state
GROUP BY 1, 2
