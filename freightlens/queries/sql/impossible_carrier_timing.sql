-- Orders delivered before their hand-off.
SELECT
    count(*) FILTER (order_delivered_customer_date < order_carrier_delivery_date)
        AS impossible_carrier_timing
FROM shop_orders
