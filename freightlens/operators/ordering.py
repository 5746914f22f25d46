"""Exact ranks, running totals and quantiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_first,
    floor,
    greatest,
    least,
    lit,
)

from freightlens.functions.arithmetic import decimal_literal
from freightlens.operators.frames import null_safe_join

VALUES_PER_BUCKET = 4_096


def with_rank(
    df: DataFrame, score_col: str, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the rank by descending ``score_col`` within ``keys``, with nulls first.

    Ties share a rank and leave gaps. Only distinct scores are sorted, and rounded scores have low
    cardinality regardless of row count. ``df`` is read twice.
    """
    rank_window = Window.partitionBy(*keys).orderBy(desc_nulls_first(score_col))
    score_counts = df.groupBy(*keys, score_col).agg(count("*").alias("tied"))
    rank = F.sum("tied").over(rank_window) - col("tied") + 1
    return null_safe_join(
        df,
        score_counts.select(*keys, score_col, rank.alias(output_col)),
        [*keys, score_col],
    )


def with_exclusive_running_total(
    df: DataFrame, keys: Sequence[str], zone: Column, order: Column, amount: Column
) -> DataFrame:
    """Add ``total_before``, the sum of ``amount`` over the group's preceding rows in ``order``.

    ``order`` must have no ties. ``zone`` range-partitions each group and must be non-decreasing
    in ``order``. A task only sorts a single zone or a group's zone totals. ``df`` is read twice.
    """
    zoned = df.withColumns({"_zone": zone, "_amount": amount})
    group_window = Window.partitionBy(*keys).orderBy("_zone")
    zone_offsets = (
        zoned.groupBy(*keys, "_zone")
        .agg(F.sum("_amount").alias("_size"))
        .select(
            *keys,
            "_zone",
            (F.sum("_size").over(group_window) - col("_size")).alias("_start"),
        )
    )
    zone_running_total = F.sum("_amount").over(
        Window.partitionBy(*keys, "_zone").orderBy(order)
    )
    zone_prefix_sums = zoned.withColumn("_before", zone_running_total - col("_amount"))
    total_before = (col("_start") + col("_before")).alias("total_before")
    return null_safe_join(zone_prefix_sums, zone_offsets, [*keys, "_zone"]).select(
        *df.columns, total_before
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    step: float,
    weight: str | None = None,
) -> DataFrame:
    """Compute the named quantiles of a decimal column for each group that has non-null values.

    Quantile ``q`` of ``n`` values is interpolated at position ``q * (n - 1)``. ``step`` is the
    resolution of the values, such as 0.01 for currency, and ``weight`` names an optional
    frequency weight column.

    Value counts are aggregated into buckets of ``VALUES_PER_BUCKET`` steps. Running totals over
    the buckets identify those that contain a target position, and only those, at most two per
    quantile, are sorted. Spark's built-in ``percentile`` would instead hold all distinct values
    of a group in the memory of one task.
    """
    frequency = F.sum(weight) if weight else count("*")
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(frequency.alias("times"))
        .withColumn(
            "bucket", floor(col(value_col).cast("double") / (step * VALUES_PER_BUCKET))
        )
    )

    def get_position(quantile: float) -> Column:
        return decimal_literal(quantile) * (col("group_size") - 1)

    group_window = Window.partitionBy(*keys)
    buckets = (
        value_counts.groupBy(*keys, "bucket")
        .agg(F.sum("times").alias("bucket_size"))
        .withColumn("group_size", F.sum("bucket_size").over(group_window))
        .withColumn(
            "bucket_end", F.sum("bucket_size").over(group_window.orderBy("bucket"))
        )
        .withColumn("bucket_start", col("bucket_end") - col("bucket_size"))
    )
    contains_quantile = lit(False)
    for quantile in quantiles.values():
        contains_quantile |= (
            _interpolation_weight(
                col("bucket_start"), col("bucket_end"), get_position(quantile)
            )
            > 0
        )

    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(value_col)
    candidates = (
        null_safe_join(
            value_counts, buckets.filter(contains_quantile), [*keys, "bucket"]
        )
        .repartition(*keys)
        .withColumn("end", col("bucket_start") + F.sum("times").over(bucket_window))
    )
    start = col("end") - col("times")
    end = col("end")
    return candidates.groupBy(*keys).agg(
        *(
            F.sum(
                col(value_col)
                * _interpolation_weight(start, end, get_position(quantile))
            ).alias(name)
            for name, quantile in quantiles.items()
        )
    )


def _interpolation_weight(start: Column, end: Column, position: Column) -> Column:
    """Return the length of the overlap between ``[position, position + 1)`` and ``[start, end)``.

    This is the interpolation weight of the values at those positions.
    """
    overlap = least(end, position + 1) - greatest(start, position)
    return greatest(overlap, lit(0)).cast("decimal(7,6)")
