-- The ten best sellers.
SELECT *
FROM {seller_league}
ORDER BY composite_score DESC NULLS FIRST, seller_id
LIMIT 10
