-- Orders delivered before their purchase.
SELECT count(*) FILTER (lead_days < 0) AS impossible_deliveries
FROM {order_rows}
