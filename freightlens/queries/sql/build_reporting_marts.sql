-- The published marts hold all rows of their definitions.
SELECT *
FROM {view_row_counts}
