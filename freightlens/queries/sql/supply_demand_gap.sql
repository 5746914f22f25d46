-- Each state's demand against its supply.
WITH buying AS (
    SELECT state, count(DISTINCT order_id) AS placed, sum(paid)
        AS bought FROM {demand_rows} GROUP BY 1
),
selling AS (
    SELECT
        seller_state AS state,
        count(DISTINCT seller_id) AS vendors,
        count(DISTINCT order_id) AS served,
        sum(price + freight_value) AS sold
    FROM order_items
    JOIN sellers USING (seller_id)
    GROUP BY 1
)
SELECT
    state,
    coalesce(placed, 0) AS demand_orders,
    coalesce(bought, 0)::DOUBLE AS demand_revenue,
    coalesce(vendors, 0) AS local_sellers,
    coalesce(served, 0) AS locally_fulfilled_orders,
    coalesce(sold, 0)::DOUBLE AS local_supply_revenue,
    round((demand_orders / vendors)::DECIMAL(38, 10), 1)::DOUBLE AS orders_per_local_seller,
    CASE
        WHEN vendors IS NULL THEN 'No Local Supply'
        WHEN bought > 2 * sold THEN 'High Import Dependency'
        WHEN bought < 0.5 * sold THEN 'Net Exporter'
        ELSE 'Balanced'
    END AS supply_demand_classification
FROM buying
FULL JOIN selling USING (state)
