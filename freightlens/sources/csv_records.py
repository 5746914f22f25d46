"""Strict parsing of raw CSV records into typed rows, with a reason for each rejection.

Spark's CSV parser repairs malformed quoting and parses numbers and dates leniently. These errors
must be reported to the data provider, so records are validated with built-in column functions.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, DateType, ShortType, StructType

from freightlens.functions.bands import first_match
from freightlens.runtime import session_settings
from freightlens.sources.schemas import (
    AMOUNT,
    CSV_RECORDS,
    COORDINATE,
    INTEGER,
    SOURCE_TABLES,
    TIMESTAMP,
    TableSpec,
)
from freightlens.sources.staging import StagingArea

HEADER_RECORD_NO = 0
FILE_KEYS = ("source_table", "file_name")
ACCEPTED, REJECTED, SKIPPED = OUTCOMES = "accepted", "rejected", "skipped"

# Spark falls back to sorting by output partition once a task reaches the writer limit, so set it
# above the partition count. Each open writer buffers one row group, so keep row groups small.
_CONCURRENT_WRITER_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(
        len(SOURCE_TABLES) * len(OUTCOMES) + 1
    ),
    "parquet.block.size": str(8 * 2**20),
}

#: Schema of a rejected record and its rejection reason.
REJECTED_SCHEMA = (
    StructType(list(CSV_RECORDS.schema))
    .add("reason", "string")
    .add("bad_column", "string")
)

# A field is either fully quoted or contains no quotes. Possessive quantifiers keep matching
# linear in time and avoid stack overflows on long input.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_QUOTING_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_COMPLETE_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\r?\z"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_FIELD_PATTERN}),)*+"(?:[^"]++|"")*+\z'

_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_FRACTIONAL_SECONDS_PATTERN = r"(?:\.[0-9]{1,6})?"


def _build_type_patterns(time_pattern: str = _TIME_PATTERN) -> dict[DataType, str]:
    """Return the validation regex for each data type."""
    return {
        ShortType(): _INTEGER_PATTERN,
        INTEGER: _INTEGER_PATTERN,
        AMOUNT: _DECIMAL_PATTERN,
        COORDINATE: _DECIMAL_PATTERN,
        TIMESTAMP: _DATE_PATTERN + time_pattern,
        DateType(): rf"{_DATE_PATTERN}(?:{time_pattern})?",
    }


def is_data_record() -> Column:
    return col("record_no") != HEADER_RECORD_NO


def list_source_tables(df: DataFrame) -> list[str]:
    """Return the distinct source table names in a DataFrame of records or lines."""
    return [row.source_table for row in df.select("source_table").distinct().collect()]


def quote_state_flags(line: Column) -> list[Column]:
    """Return the quote state flags used to assemble multiline records.

    ``opens``: whether the line ends inside a quoted field, assuming it starts a record.
    ``closes``: assuming the line starts inside a quoted field, true if it completes the record,
    false if its quoting is invalid, and null if it also ends inside a quoted field.
    """
    has_quote = line.contains('"')
    continuation = concat(lit('"'), line)
    closes = when(
        has_quote & ~continuation.rlike(_UNCLOSED_QUOTE_PATTERN),
        continuation.rlike(_COMPLETE_RECORD_PATTERN),
    )
    return [
        (has_quote & line.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("opens"),
        closes.alias("closes"),
    ]


def validate_records(
    records_df: DataFrame,
    header: Column | None = None,
    fractional_seconds: bool = False,
) -> DataFrame:
    """Validate source table records in one pass, adding ``outcome``, ``fields`` and ``reason``.

    Rejection reasons are ``bad_quoting``, ``field_count`` and ``bad_value``. For ``bad_value``,
    ``bad_column`` names the first invalid column in schema order. Header rows are skipped.

    Fields are mapped by position unless ``header`` provides the file's column ``names`` and the
    ``positions`` of the table's columns among them. In that case, empty lines are also skipped,
    and records can also be rejected as ``repeated_header`` or ``bad_header``.
    """
    layout = table_layout()
    raw_fields = col("as_written")
    fields = raw_fields
    expected_count = layout.width
    is_skipped = ~is_data_record()
    header_rules = []
    if header is not None:
        fields = transform(
            header["positions"], lambda position: get(raw_fields, position)
        )
        expected_count = size(header["names"])
        is_skipped = is_skipped | (col("record_text") == "")
        header_rules = [
            (header["positions"].isNull(), "bad_header"),
            (raw_fields == header["names"], "repeated_header"),
        ]
    type_patterns = _build_type_patterns(
        _TIME_PATTERN + _FRACTIONAL_SECONDS_PATTERN
        if fractional_seconds
        else _TIME_PATTERN
    )
    invalid_columns = F.filter(
        layout.typed,
        lambda c: ~_is_valid_field(get("fields", c.position), c.type, type_patterns),
    )
    has_expected_count = size(raw_fields) == expected_count
    record_rules = [
        (raw_fields.isNull(), "bad_quoting"),
        (~has_expected_count, "field_count"),
        (col("bad_column").isNotNull(), "bad_value"),
    ]
    outcome = first_match(
        [(is_skipped, SKIPPED), (col("reason").isNull(), ACCEPTED)], REJECTED
    )
    return (
        records_df.filter(col("source_table").isin(*SOURCE_TABLES))
        .withColumn("as_written", _evaluate_once(split_fields(col("record_text"))))
        .withColumn("fields", _evaluate_once(fields))
        .withColumn(
            "bad_column",
            _evaluate_once(when(has_expected_count, get(invalid_columns, 0)["name"])),
        )
        .withColumn("reason", first_match([*header_rules, *record_rules]))
        .select(
            *records_df.columns,
            "fields",
            "reason",
            "bad_column",
            outcome.alias("outcome"),
        )
    )


def stage_records(
    validated_df: DataFrame, staging: StagingArea, keep_text: bool = False
) -> DataFrame:
    """Stage validated records, partitioned by table and outcome to allow partition pruning.

    Only rejected records retain their raw text; set ``keep_text`` if a later check may quarantine
    others. Tasks write records as they are parsed, so memory usage does not grow with row count.
    """
    if not keep_text:
        rejected_text = when(col("outcome") == REJECTED, col("record_text"))
        validated_df = validated_df.withColumn("record_text", rejected_text)
    with session_settings(validated_df.sparkSession, _CONCURRENT_WRITER_CONF):
        return staging.scratch(validated_df, "source_table", "outcome").select(
            *validated_df.columns
        )


def cast_records(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a table's accepted and rejected records, replacing ``fields`` with typed columns."""
    raw_columns = {
        name: get("fields", position) for position, name in enumerate(spec.columns)
    }
    table_df = validated_df.filter(
        (col("source_table") == spec.name) & (col("outcome") != SKIPPED)
    )
    return conform_schema(
        table_df.withColumns(raw_columns).drop("fields", "outcome"), spec
    )


def select_accepted_rows(
    validated_df: DataFrame, spec: TableSpec, *metadata_columns: str
) -> DataFrame:
    """Select ``metadata_columns`` followed by the typed columns of a table's accepted records."""
    accepted_df = validated_df.filter(col("outcome") == ACCEPTED)
    return cast_records(accepted_df, spec).select(*metadata_columns, *spec.columns)


def select_all_accepted_rows(
    validated_df: DataFrame, *metadata_columns: str
) -> DataFrame:
    """Return accepted records in the nine tables' combined schema; unused columns are null."""
    position_rules_by_field = defaultdict(list)
    for spec in SOURCE_TABLES.values():
        for position, field in enumerate(spec.schema):
            position_rules_by_field[field].append(
                (col("source_table") == spec.name, position)
            )
    typed_columns = [
        _try_cast_text(
            get("fields", first_match(position_rules)), field.dataType
        ).alias(field.name)
        for field, position_rules in position_rules_by_field.items()
    ]
    return validated_df.filter(col("outcome") == ACCEPTED).select(
        *metadata_columns, *typed_columns
    )


def rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records with their raw text and rejection reason."""
    return validated_df.filter(col("outcome") == REJECTED).select(
        *REJECTED_SCHEMA.names
    )


def conform_schema(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename and cast string columns to the table schema. Empty or unparsable values become null.

    Accepts canonical or source column names. Columns outside the schema are left unchanged.
    """
    renamed_df = raw_df.toDF(*map(spec.column_for, raw_df.columns))
    return renamed_df.withColumns(
        {c.name: _try_cast_text(col(c.name), c.dataType) for c in spec.schema}
    )


def _try_cast_text(text: Column, data_type: DataType) -> Column:
    return nullif(text, lit("")).try_cast(data_type.simpleString())


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in an explode so that Spark does not inline it into every downstream filter."""
    return explode(array(expr))


def table_layout() -> Column:
    """Look up the column count, header aliases and typed columns of each record's source table."""
    layouts = {
        name: {
            "width": len(spec.columns),
            "spellings": [
                [name, spec.source_headers.get(name, name)] for name in spec.columns
            ],
            "typed": [
                {
                    "name": field.name,
                    "position": position,
                    "type": field.dataType.simpleString(),
                }
                for position, field in enumerate(spec.schema)
                if field.dataType in _build_type_patterns()
            ],
        }
        for name, spec in SOURCE_TABLES.items()
    }
    typed_columns_ddl = "array<struct<name: string, position: int, type: string>>"
    layout_ddl = f"struct<width: int, spellings: array<array<string>>, typed: {typed_columns_ddl}>"
    layout_by_table = from_json(lit(json.dumps(layouts)), f"map<string, {layout_ddl}>")
    return try_element_at(layout_by_table, col("source_table"))


def _is_valid_field(
    text: Column, type_name: Column, type_patterns: Mapping[DataType, str]
) -> Column:
    """Check that a field is empty, or matches its type's format and is within range."""
    rules = [(text == "", True)]
    for data_type, pattern in type_patterns.items():
        # Validate dates as timestamps, because a date cast would ignore an invalid time component.
        value = text.try_cast(TIMESTAMP if data_type == DateType() else data_type)
        is_valid = text.rlike(rf"\A{pattern}\z") & value.isNotNull()
        rules.append((type_name == data_type.simpleString(), is_valid))
    return first_match(rules)


def split_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields, or return null if its quoting is invalid."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        unescaped = replace(inner, lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return first_match(
        [
            (~record.contains('"'), split(record, ",")),
            (record.rlike(_VALID_QUOTING_PATTERN), transform(raw_fields, unquote)),
        ]
    )
