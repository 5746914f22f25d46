-- Items with a zero or negative amount.
SELECT
    count(*) FILTER (price = 0) AS zero_price_items,
    count(*) FILTER (price < 0) AS negative_price_items,
    count(*) FILTER (freight_value < 0) AS negative_freight_items
FROM order_items
