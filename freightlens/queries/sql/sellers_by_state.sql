-- Scored sellers per state.
SELECT seller_state, count(*) AS seller_count
FROM {mart_seller_scorecard}
GROUP BY 1
