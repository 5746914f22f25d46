"""Queries that parse and load incoming CSV data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators.frames import count_rows_per_table
from freightlens.plans import load
from freightlens.queries.presentation import normalize_numeric_types
from freightlens.runtime import new_work_dir, run_concurrently
from freightlens.sources.csv_records import (
    select_accepted_rows,
    select_all_accepted_rows,
    validate_records,
    rejected_records,
)
from freightlens.sources.schemas import ORDERS
from freightlens.sources.tables import Tables
from freightlens.sources.warehouse import Warehouse


def load_source_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw CSV records into the nine source tables and verify the row counts."""
    warehouse = Warehouse(spark, output_dir or new_work_dir(spark, "warehouse"))
    return load.load_records(Tables(spark, data_dir).csv_records, warehouse)


def load_with_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw records that satisfy all constraints and count rejects by violated rule."""
    warehouse = Warehouse(spark, output_dir or new_work_dir(spark, "warehouse"))
    return load.load_records(
        Tables(spark, data_dir).csv_records, warehouse, constraints=True
    )


def load_csv_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load external CSV files stored as text blocks and verify the row counts."""
    warehouse = Warehouse(spark, output_dir or new_work_dir(spark, "warehouse"))
    return load.load_blocks(Tables(spark, data_dir).csv_blocks, warehouse)


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw order records, cast to the orders schema."""
    return select_accepted_rows(
        validate_records(Tables(spark, data_dir).csv_records), ORDERS, "record_id"
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw records of all nine tables, cast to a combined schema."""
    validated_df = validate_records(Tables(spark, data_dir).csv_records)
    return normalize_numeric_types(
        select_all_accepted_rows(validated_df, "record_id", "source_table")
    )


def rejected_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source location and rejection reason of each invalid raw record."""
    rejected_df = rejected_records(
        validate_records(Tables(spark, data_dir).csv_records)
    )
    return normalize_numeric_types(rejected_df.drop("record_text"))


def table_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the warehouse's source tables from ``data_dir`` and return their row counts."""
    warehouse = Warehouse(spark, output_dir or new_work_dir(spark, "warehouse"))
    sources = Tables(spark, data_dir).source_tables()
    written_tables = run_concurrently(
        spark, lambda name: warehouse.replace(name, sources[name]), sources
    )
    return count_rows_per_table(written_tables)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the nine source tables."""
    return count_rows_per_table(Tables(spark, data_dir).source_tables())
