-- The history and horizon of each eligible category, with holidays.
WITH history AS {eligible_series},
days AS (
    SELECT *, false AS is_forecast FROM history
    UNION ALL
    SELECT *, NULL, true FROM {future_calendar} SEMI JOIN history USING (category)
)
SELECT *
FROM days
LEFT JOIN {holiday_days} USING (order_date)
