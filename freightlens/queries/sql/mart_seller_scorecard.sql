-- The seller mart.
SELECT * EXCLUDE (all_months, order_month)
FROM {seller_rankings}
WHERE all_months
