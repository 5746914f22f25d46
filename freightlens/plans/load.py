"""Load CSV input into the nine source tables, overwriting their contents.

The input can be a directory of files, a table of text blocks or a table of raw records. Each is
parsed once by the same strict parser and staged by table and outcome. Counts are then reconciled:
every line must belong to a record, and every record must be either loaded or quarantined.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from graphlib import TopologicalSorter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull

from freightlens.operators.constraints import VIOLATION_TYPES, enforce_constraints
from freightlens.operators.frames import count_rows_per_table, union_all
from freightlens.runtime import run_concurrently
from freightlens.sources.csv_files import find_source_files, require_all_tables
from freightlens.sources.csv_headers import validate_lines
from freightlens.sources.csv_lines import split_blocks_into_lines, read_file_lines
from freightlens.sources.csv_records import (
    SKIPPED,
    select_accepted_rows,
    validate_records,
    is_data_record,
    rejected_records,
    stage_records,
    list_source_tables,
    cast_records,
)
from freightlens.sources.schemas import SOURCE_TABLES
from freightlens.sources.staging import StagingArea
from freightlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "rejected_records"


class RowCountError(RuntimeError):
    """Raised when the loaded and rejected row counts do not reconcile with the input."""


def load_records(
    records: DataFrame, warehouse: Warehouse, constraints: bool = False
) -> DataFrame:
    """Load every well-formed raw record.

    Returns each table's ``row_count``, ``rejected_count`` and ``null_values``. If any table has no
    input file, nothing is overwritten.

    With ``constraints``, only records that satisfy all key and check constraints are loaded, and
    a table with no input file ends up empty. The report then contains the ``loaded`` count and the
    rejected count for each violation type.
    """
    source_records = records.filter(col("source_table").isin(*SOURCE_TABLES))
    delivered = dict(
        source_records.groupBy("source_table").agg(count_if(is_data_record())).collect()
    )
    if not constraints:
        require_all_tables(delivered)
    with StagingArea(warehouse.spark, "load") as staging:
        staged = stage_records(
            validate_records(records), staging, keep_text=constraints
        )
        return _store(staged, delivered, warehouse, staging, constraints)


def load_files(
    input_dir: str, warehouse: Warehouse, constraints: bool = False
) -> DataFrame:
    """Load a directory of CSV files like ``load_records``, failing on a missing file or column."""
    files = find_source_files(warehouse.spark, input_dir)
    paths = {
        table: [entry.path for entry in entries] for table, entries in files.items()
    }
    with StagingArea(warehouse.spark, "load") as staging:
        lines = read_file_lines(warehouse.spark, paths, staging)
        return _load_lines(
            lines, validate_lines(lines, staging), warehouse, staging, constraints
        )


def load_blocks(
    blocks: DataFrame, warehouse: Warehouse, constraints: bool = False
) -> DataFrame:
    """Load files supplied as text blocks. A file with an invalid header is quarantined in full."""
    blocks = blocks.filter(col("source_table").isin(*SOURCE_TABLES))
    require_all_tables(list_source_tables(blocks))
    with StagingArea(warehouse.spark, "load") as staging:
        lines = split_blocks_into_lines(blocks, staging)
        validated = validate_lines(lines, staging, stop_at_bad_header=False)
        return _load_lines(lines, validated, warehouse, staging, constraints)


def _load_lines(
    lines: DataFrame,
    validated: DataFrame,
    warehouse: Warehouse,
    staging: StagingArea,
    constraints: bool,
) -> DataFrame:
    staged = stage_records(validated, staging, keep_text=constraints)
    record_count = count_if(col("outcome") != SKIPPED)
    counts = (
        staged.groupBy("source_table").agg(F.sum("n_lines"), record_count).collect()
    )
    parsed_lines = sum(n_lines for _, n_lines, _ in counts)
    total_lines = lines.count()
    if parsed_lines != total_lines:
        raise RowCountError(
            f"The records hold {parsed_lines} of the delivery's {total_lines} lines"
        )
    delivered = {table: count for table, _, count in counts}
    return _store(staged, delivered, warehouse, staging, constraints)


def _store(
    staged: DataFrame,
    delivered: Mapping[str, int],
    warehouse: Warehouse,
    staging: StagingArea,
    constraints: bool,
) -> DataFrame:
    if constraints:
        report = _store_with_constraints(staged, warehouse, staging)
        return _reconcile_row_counts(report, delivered, "loaded", VIOLATION_TYPES)
    return _reconcile_row_counts(
        _store_all(staged, warehouse), delivered, "row_count", ["rejected_count"]
    )


def _store_all(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write accepted records, quarantine rejected ones, and return the stored counts per table."""

    def write_table(name: str) -> DataFrame:
        if name == QUARANTINE_TABLE:
            stored = warehouse.replace(name, rejected_records(staged))
            return stored.select(col("source_table").alias("table_name"))
        stored = warehouse.replace(
            name, select_accepted_rows(staged, SOURCE_TABLES[name])
        )
        null_count = sum(col(column).isNull().cast("int") for column in stored.columns)
        return stored.select(lit(name).alias("table_name"), null_count.alias("nulls"))

    stats_by_table = run_concurrently(
        warehouse.spark, write_table, [*SOURCE_TABLES, QUARANTINE_TABLE]
    )
    row_stats = union_all(stats_by_table.values())
    return row_stats.groupBy("table_name").agg(
        F.count("nulls").alias("row_count"),
        count_if(col("nulls").isNull()).alias("rejected_count"),
        zeroifnull(F.sum("nulls")).alias("null_values"),
    )


def _store_with_constraints(
    staged: DataFrame, warehouse: Warehouse, staging: StagingArea
) -> DataFrame:
    """Write the records that satisfy all constraints, loading parent tables before child tables."""

    def load_table(name: str) -> DataFrame:
        spec = SOURCE_TABLES[name]
        parents = {
            parent: warehouse.read(parent) for parent in spec.foreign_keys.values()
        }
        valid, invalid = enforce_constraints(
            cast_records(staged, spec), spec, parents, staging
        )
        warehouse.replace(name, valid)
        return invalid

    sorter = TopologicalSorter(
        {name: spec.foreign_keys.values() for name, spec in SOURCE_TABLES.items()}
    )
    sorter.prepare()
    rejected: list[DataFrame] = []
    while ready_tables := sorter.get_ready():
        rejected += run_concurrently(warehouse.spark, load_table, ready_tables).values()
        sorter.done(*ready_tables)

    violation_counts = (
        warehouse.replace(QUARANTINE_TABLE, union_all(rejected))
        .groupBy(col("source_table").alias("table_name"))
        .agg(
            *(
                count_if(col("broken_rule") == rule).alias(rule)
                for rule in VIOLATION_TYPES
            )
        )
    )
    loaded_counts = count_rows_per_table(
        warehouse.tables.source_tables(), count="loaded"
    )
    return loaded_counts.join(violation_counts, "table_name", "left").fillna(0)


def _reconcile_row_counts(
    report: DataFrame,
    delivered: Mapping[str, int],
    loaded_col: str,
    rejected_cols: Sequence[str],
) -> DataFrame:
    """Reconcile the report with the input counts, and return it with one row per source table."""
    counts_by_table = {row.table_name: row.asDict() for row in report.collect()}
    zeros = dict.fromkeys(report.columns, 0)
    rows = [
        counts_by_table.get(name, zeros | {"table_name": name})
        for name in sorted(SOURCE_TABLES)
    ]
    for row in rows:
        actual = row[loaded_col] + sum(row[column] for column in rejected_cols)
        expected = delivered.get(row["table_name"], 0)
        if actual != expected:
            raise RowCountError(
                f"{row['table_name']}: found {actual} of {expected} records"
            )
    log.info(
        "Loaded %d rows into %d tables", sum(row[loaded_col] for row in rows), len(rows)
    )
    return report.sparkSession.createDataFrame(pa.Table.from_pylist(rows))
