-- Items over three deviations from the mean of the positive prices.
WITH outliers AS (
    SELECT price
    FROM order_items
    QUALIFY abs(price - avg(price) FILTER (price > 0) OVER ())
        > 3 * stddev_samp(price) FILTER (price > 0) OVER ()
)
SELECT
    count(*) AS outlier_items,
    min(price)::DOUBLE AS min_outlier_price,
    max(price)::DOUBLE AS max_outlier_price
FROM outliers
