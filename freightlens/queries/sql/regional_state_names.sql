-- The regional mart with full state names.
SELECT mart.*, coalesce(full_name, state) AS state_name
FROM {mart_regional_demand} AS mart
LEFT JOIN {states} USING (state)
