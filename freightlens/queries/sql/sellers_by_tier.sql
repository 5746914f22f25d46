-- Scored sellers per volume tier.
SELECT
    volume_tier,
    count(*) AS seller_count,
    100 * count(*) / sum(count(*)) OVER () AS pct_of_sellers
FROM {mart_seller_scorecard}
GROUP BY 1
