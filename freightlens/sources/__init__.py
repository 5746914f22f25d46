"""Table definitions and I/O for Parquet, CSV files and raw CSV records."""
