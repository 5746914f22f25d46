"""Read and write standard CSV: UTF-8, a header row, doubled quotes and empty fields for null."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from freightlens.sources.csv_headers import validate_lines
from freightlens.sources.csv_lines import read_file_lines
from freightlens.sources.csv_records import (
    select_accepted_rows,
    rejected_records,
    stage_records,
)
from freightlens.sources.schemas import CATEGORIES, ORDERS, SOURCE_TABLES, TableSpec
from freightlens.sources.staging import StagingArea
from freightlens.sources.storage import FileEntry, HadoopStorage

CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"'}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
SUCCESS_MARKER = "_SUCCESS"

#: Limit the rows per output file so that any reader can distribute the files across tasks.
MAX_RECORDS_PER_FILE = 1_000_000

# Each table's file name in the shop system's export, without the shop name prefix.
SHOP_FILE_NAMES = {table: f"{table}_dataset" for table in SOURCE_TABLES} | {
    ORDERS.name: "orders_dataset",
    CATEGORIES.name: "product_category_name_translation",
}


class MissingTablesError(FileNotFoundError):
    """Raised when one or more source tables have no input file."""

    def __init__(self, tables: Sequence[str]) -> None:
        super().__init__(f"The delivery has no file for: {', '.join(tables)}")
        self.tables = list(tables)


def require_all_tables(available_tables: Iterable[str]) -> None:
    missing = sorted(SOURCE_TABLES.keys() - set(available_tables))
    if missing:
        raise MissingTablesError(missing)


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` as CSV part files, overwriting ``output_dir``.

    Each file has a header, and sort order is preserved across files. If the write fails, the
    existing files are left unchanged.
    """
    # Casting to string includes fractional seconds only when they are nonzero.
    timestamp_casts = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    with HadoopStorage(df.sparkSession).replacing(output_dir) as temp_dir:
        (
            df.withColumns(timestamp_casts)
            .write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .csv(temp_dir, lineSep="\n", **CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS)
        )


def is_write_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether ``output_dir`` has the success marker of a completed ``write_csv``."""
    return HadoopStorage(spark).exists(f"{output_dir}/{SUCCESS_MARKER}")


def read_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output of ``write_csv``, with all columns as strings.

    These part files are well formed and bounded in size, so Spark's built-in reader can read one
    per task. Use the strict loader for files from any other source.
    """
    return spark.read.csv(
        input_dir, multiLine=True, lineSep="\n", mode="FAILFAST", **CSV_OPTIONS
    )


def find_source_files(
    spark: SparkSession, input_dir: str
) -> dict[str, list[FileEntry]]:
    """Find the CSV files or directories for each source table, raising if a table has none.

    For example, ``customers.csv``, ``customers_00001.csv`` and ``myshop_customers_dataset.csv``
    all match the customers table.
    """
    entries = HadoopStorage(spark).entries(input_dir)
    files_by_table = {}
    for table, shop_file_name in SHOP_FILE_NAMES.items():
        file_pattern = re.compile(
            rf"({table}|([^_.].*_)?{shop_file_name})(_\d+)?\.csv(\.gz)?"
        )
        files_by_table[table] = [
            entry for entry in entries if file_pattern.fullmatch(entry.name)
        ]
    require_all_tables(table for table, files in files_by_table.items() if files)
    return files_by_table


def read_source_table(
    spark: SparkSession, paths: Sequence[str], spec: TableSpec
) -> DataFrame:
    """Read a table's CSV files, of any size, into typed rows, raising if any record is invalid."""
    with StagingArea(spark, spec.name) as staging:
        lines_df = read_file_lines(spark, {spec.name: paths}, staging)
        staged_df = stage_records(validate_lines(lines_df, staging), staging)
        if (
            rejected_row := rejected_records(staged_df)
            .select("file_name", "record_no", "reason")
            .first()
        ):
            raise ValueError(
                "{0} cannot be read after {1} lines: {2}".format(*rejected_row)
            )
        return staging.result(select_accepted_rows(staged_df, spec))


def write_source_table(df: DataFrame, spec: TableSpec, output_dir: str) -> None:
    """Write a table as CSV under ``output_dir``, using the shop system's header names."""
    export_df = df.select(*spec.columns).withColumnsRenamed(dict(spec.source_headers))
    write_csv(export_df, f"{output_dir}/{spec.name}.csv")
