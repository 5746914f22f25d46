-- The number of rows of each mart.
SELECT *
FROM (
    VALUES
        ('vw_exec_kpis', (SELECT count(*) FROM {mart_exec_kpis})),
        ('vw_seller_scorecard', (SELECT count(*) FROM {mart_seller_scorecard})),
        ('vw_regional_demand', (SELECT count(*) FROM {mart_regional_demand})),
        ('vw_category_daily_orders', (SELECT count(*) FROM {mart_category_daily}))
) AS marts(view_name, "rows")
