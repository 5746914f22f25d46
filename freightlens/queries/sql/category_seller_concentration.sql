-- How each category's shipments are spread over its sellers.
WITH supply AS (
    SELECT
        category,
        seller_id,
        count(DISTINCT order_id) AS shipments,
        shipments / sum(shipments) OVER (PARTITION BY category) AS share
    FROM {category_item_rows}
    JOIN {order_rows} USING (order_id)
    WHERE active AND seller_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    category,
    sum(shipments)::BIGINT AS total_shipments,
    count(*) AS seller_count,
    first(seller_id ORDER BY shipments DESC, seller_id) AS top_seller,
    round((100 * max(share))::DECIMAL(38, 10), 2)::DOUBLE AS top_seller_pct,
    1 / sum(share * share) AS effective_sellers
FROM supply
GROUP BY 1
