-- Items and revenue per category and price class.
SELECT
    category,
    CASE
        WHEN price < 50 THEN 'Budget (<R$50)'
        WHEN price < 200 THEN 'Mid-Range (R$50-200)'
        WHEN price < 500 THEN 'Premium (R$200-500)'
        ELSE 'Luxury (R$500+)'
    END AS price_band,
    count(*) AS item_count,
    sum(price)::DOUBLE AS revenue_in_band,
    round(avg(price)::DECIMAL(38, 10), 2)::DOUBLE AS avg_price
FROM {category_item_rows}
GROUP BY 1, 2
