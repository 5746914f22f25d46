-- The replaced tables hold all rows of their sources.
SELECT *
FROM {table_row_counts}
