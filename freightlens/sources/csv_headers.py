"""Map CSV fields to table columns using each file's header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    flatten,
    forall,
    lit,
    ltrim,
    sequence,
    size,
    struct,
    transform,
    when,
)

from freightlens.sources.csv_records import (
    FILE_KEYS,
    validate_records,
    split_fields,
    table_layout,
)
from freightlens.sources.csv_splitting import assemble_records, strip_carriage_return
from freightlens.sources.staging import StagingArea

BYTE_ORDER_MARK = "\ufeff"
MAX_FILES_IN_ERROR = 20


class HeaderError(ValueError):
    """Raised when a CSV header omits or duplicates a table column."""


def validate_lines(
    lines_df: DataFrame, staging: StagingArea, stop_at_bad_header: bool = True
) -> DataFrame:
    """Assemble lines into records with a file-ordered ``record_id`` and run ``validate_records``.

    Headers may use canonical or source column names in any order; unknown columns are ignored. A
    missing or duplicate column raises if ``stop_at_bad_header`` is set, and otherwise rejects that
    file's records. Timestamps may have fractional seconds, as in files written by this library.
    """
    headers_df = staging.scratch(_parse_headers(lines_df))
    if stop_at_bad_header:
        invalid_df = headers_df.filter(col("header.positions").isNull()).select(
            *FILE_KEYS, "header.names"
        )
        if invalid_headers := invalid_df.orderBy(*FILE_KEYS).take(MAX_FILES_IN_ERROR):
            errors = (
                f"The header of {table} in {file} is {names}"
                for table, file, names in invalid_headers
            )
            raise HeaderError("; ".join(errors))
    records_df = assemble_records(lines_df, staging).withColumn(
        "record_id", struct("file_name", "record_no")
    )
    records_df = records_df.join(headers_df, list(FILE_KEYS))
    return validate_records(records_df, col("header"), fractional_seconds=True).drop(
        "header"
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's header into its ``names`` and the ``positions`` of the table's columns."""
    names = col("names")
    indices = sequence(lit(0), size(names) - 1)
    matches = transform(
        table_layout()["spellings"],
        lambda aliases: F.filter(indices, lambda i: array_contains(aliases, names[i])),
    )
    positions = when(
        forall(matches, lambda column_matches: size(column_matches) == 1),
        flatten(matches),
    )
    header_text = ltrim(strip_carriage_return(col("line")), lit(BYTE_ORDER_MARK))
    return (
        lines_df.filter(col("line_no") == 0)
        .withColumn("names", split_fields(header_text))
        .select(*FILE_KEYS, struct(names, positions.alias("positions")).alias("header"))
    )
