"""Helpers for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, to_json

MAX_BROADCAST_BYTES = 32 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge one-row summaries with different columns into a single row."""
    combined = union_all(summaries)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def count_rows_per_table(
    tables: Mapping[str, DataFrame], name: str = "table_name", count: str = "row_count"
) -> DataFrame:
    """Return the row count of each table, sorted by table name."""
    return union_all(
        df.agg(lit(table).alias(name), F.count("*").alias(count))
        for table, df in tables.items()
    ).orderBy(name)


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether a materialized DataFrame is small enough to broadcast.

    Spark does not know its size in advance, and would shuffle the other side of a join to find out.
    """
    (size_bytes,) = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def filter_by_keys(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Keep the ``rows`` whose key is in the materialized ``lookup``; ``left_anti`` inverts this.

    ``rows`` is not shuffled as long as the lookup keys are small enough to broadcast.
    """
    keys = lookup.select(key)
    return rows.join(
        broadcast(keys) if is_broadcastable(keys) else keys.distinct(), key, how
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys with null-safe equality, so null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def with_summary(rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a one-row ``summary`` to every row using a scalar subquery."""
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


def with_group_stats(
    rows: DataFrame, keys: Sequence[str], **stats: Column
) -> DataFrame:
    """Add aggregates over each row's group, or over all rows if there are no ``keys``.

    Unlike a window, this never collects a whole group in one task. It reads ``rows`` twice.
    """
    group_stats = rows.groupBy(*keys).agg(
        *(stat.alias(name) for name, stat in stats.items())
    )
    return (
        null_safe_join(rows, group_stats, keys)
        if keys
        else with_summary(rows, group_stats)
    )
