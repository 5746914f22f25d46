-- The explanation that each day would get if it were flagged.
WITH events AS (
    SELECT event, unnest(dates)::DATE AS order_date
    FROM (
        VALUES
            ('New Year', ['2018-01-01']),
            ('Carnaval', ['2017-02-27', '2017-02-28', '2017-03-01']),
            ('Independence Day', ['2017-09-07']),
            ('Nossa Senhora Aparecida', ['2017-10-12']),
            ('Finados', ['2017-11-02']),
            ('Republic Day', ['2017-11-15']),
            ('Black Friday', ['2016-11-25', '2017-11-24']),
            ('Christmas', ['2016-12-25', '2017-12-25']),
            ('Post-Christmas', ['2016-12-26', '2017-12-26'])
    ) AS calendar(event, dates)
)
SELECT
    order_date,
    daily_orders,
    deviation_pct,
    CASE
        WHEN event IS NOT NULL THEN event
        WHEN deviation_pct > 50 AND is_weekend = 1 THEN 'Weekend Demand Spike'
        WHEN deviation_pct > 50 AND month >= 11 THEN 'Holiday Season Spike'
        WHEN deviation_pct > 50 THEN 'Unusual Demand Spike'
        WHEN deviation_pct < -40 AND is_weekend = 1 THEN 'Weekend Demand Drop'
        WHEN deviation_pct < -40 THEN 'Unusual Demand Drop'
        ELSE 'Minor Anomaly'
    END AS anomaly_type
FROM {daily_demand_features}
LEFT JOIN events USING (order_date)
