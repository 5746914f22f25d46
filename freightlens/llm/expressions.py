"""Column expressions shared by the text operators. Null text is treated as empty."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    inline_outer,
    lit,
    regexp_extract_all,
    struct,
)

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def extract_words(text: Column, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal of any size, which Spark parses once during query planning."""
    return from_json(lit(json.dumps(value)), data_type)


def filter_by_vocabulary(array_col: str, vocabulary: Iterable[str]) -> Column:
    """Filter an array column to the elements in ``vocabulary``, using one hash lookup per element."""
    literals = ", ".join(
        f"string(X'{word.encode().hex()}')" for word in sorted(vocabulary)
    )
    return expr(f"filter({array_col}, word -> word IN ({literals or 'NULL'}))")


def select_document_bytes(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` as UTF-8 bytes, dropping rows with a null id."""
    return documents.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    ).filter(col("doc_id").isNotNull())


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Spark may inline a regular column's expression into a downstream lambda or filter, which then
    re-evaluates it for every array element. Generator output is never inlined.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    # Evaluate in a projection to get codegen; a generator would interpret the expressions.
    projected = df.withColumn("_values", values)
    return projected.select(*df.columns, inline_outer(array("_values")))
