-- Shipments per 250 km of distance between seller and customer.
WITH places AS (
    SELECT
        geolocation_zip_code AS zip_code,
        radians(median(geolocation_lat::DOUBLE)) AS lat,
        radians(median(geolocation_lng::DOUBLE)) AS lng
    FROM geolocation
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    GROUP BY 1
),
shipments AS (
    SELECT order_id, seller_id, customer_id, overdue, lead_days, sum(freight_value) AS freight
    FROM (SELECT DISTINCT * FROM {order_rows} WHERE completed)
    JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
    GROUP BY ALL
),
measured AS (
    SELECT
        shipments.*,
        2 * 6371 * asin(sqrt(
            pow(sin((b.lat - a.lat) / 2), 2)
            + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2)
        )) AS km
    FROM shipments
    JOIN sellers USING (seller_id)
    JOIN customers USING (customer_id)
    LEFT JOIN places AS a ON a.zip_code = seller_zip_code
    LEFT JOIN places AS b ON b.zip_code = customer_zip_code
)
SELECT
    floor(km / 250)::BIGINT * 250 AS distance_from_km,
    count(*) AS shipments,
    count(*) FILTER (overdue) AS late_shipments,
    avg(lead_days) AS avg_lead_time_days,
    avg(freight) AS avg_freight
FROM measured
GROUP BY 1
