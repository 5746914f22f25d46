-- The ten orders loaded most often.
SELECT *
FROM (SELECT order_id, count(*) AS occurrences FROM shop_orders GROUP BY 1)
WHERE occurrences > 1
ORDER BY occurrences DESC, order_id
LIMIT 10
