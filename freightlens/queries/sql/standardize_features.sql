-- The ten features of the forest, in deviations from their means.
WITH features AS (
    SELECT
        order_date,
        daily_orders,
        rolling_7d_avg,
        rolling_30d_avg,
        rolling_7d_std,
        deviation_from_7d,
        lag_1d,
        lag_7d,
        is_weekend,
        month,
        week_of_year
    FROM {daily_demand_features}
)
SELECT
    order_date,
    coalesce(
        (COLUMNS(* EXCLUDE (order_date)) - avg(COLUMNS(* EXCLUDE (order_date))) OVER ())
            / nullif(stddev_pop(COLUMNS(* EXCLUDE (order_date))) OVER (), 0),
        0
    )
FROM features
