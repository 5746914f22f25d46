-- The seller's and the carrier's part of the lead time.
WITH means AS (
    SELECT
        avg(epoch(order_carrier_delivery_date - order_purchase_timestamp)) / 86400 AS seller,
        avg(epoch(order_delivered_customer_date - order_carrier_delivery_date)) / 86400 AS carrier,
        avg(lead_days) AS whole
    FROM {order_rows}
    WHERE delivered
)
SELECT
    round(seller::DECIMAL(38, 10), 1)::DOUBLE AS avg_seller_processing_days,
    round(carrier::DECIMAL(38, 10), 1)::DOUBLE AS avg_carrier_transit_days,
    round(whole::DECIMAL(38, 10), 1)::DOUBLE AS avg_total_lead_time_days,
    round((100 * seller / nullif(whole, 0))::DECIMAL(38, 10), 1)::DOUBLE AS pct_time_in_seller_hands
FROM means
