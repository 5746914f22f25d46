"""Price outlier detection by z-score, using the sample standard deviation.

Items are first aggregated to a count per price in cents. Means and standard deviations then come
from exact integer sums, so a price exactly on a bound is classified deterministically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, struct, when, zeroifnull

from freightlens.functions.arithmetic import decimal_literal, float_ratio
from freightlens.operators.frames import union_all, with_group_stats
from freightlens.operators.grain import categorize_items
from freightlens.runtime import materialize

#: Bounds, in cents, are rounded to this many decimal places to remove floating-point noise.
BOUND_DIGITS = 7


def _count_items_by_price(items: DataFrame, *keys: str) -> DataFrame:
    cents = (col("price") * 100).cast("bigint").alias("cents")
    return items.groupBy(*keys, cents).agg(F.count("*").alias("items"))


def _outlier_bounds(item_count: Column, z_threshold: float) -> Column:
    """Aggregate price counts into ``mean``, ``low`` and ``high``; bounds are null for one item."""
    weight = item_count.cast("decimal(18,0)")
    count = F.sum(weight)
    total = F.sum(weight * col("cents"))
    sum_of_squares = F.sum(weight * col("cents") * col("cents"))
    mean = float_ratio(total, count)
    margin = z_threshold * sqrt(
        float_ratio(count * sum_of_squares - total * total, count * (count - 1))
    )
    return struct(
        mean.alias("mean"),
        F.round(mean - margin, BOUND_DIGITS).alias("low"),
        F.round(mean + margin, BOUND_DIGITS).alias("high"),
    )


def price_outliers(items: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Return a one-row summary with the number of outlier items and their price range.

    Zero and negative prices are excluded when computing the bounds, but can still be outliers.
    """
    price_counts = materialize(_count_items_by_price(items))
    positive_price_count = when(col("cents") > 0, col("items"))
    return (
        with_group_stats(
            price_counts,
            keys=(),
            plausible=_outlier_bounds(positive_price_count, z_threshold),
        )
        .filter(~col("cents").between(col("plausible.low"), col("plausible.high")))
        .agg(
            zeroifnull(F.sum("items")).alias("outlier_items"),
            (F.min("cents") * decimal_literal(0.01)).alias("min_outlier_price"),
            (F.max("cents") * decimal_literal(0.01)).alias("max_outlier_price"),
        )
    )


def price_outliers_iterated(
    items: DataFrame, products: DataFrame, categories: DataFrame, z_threshold: float = 3
) -> DataFrame:
    """Summarize each category's prices after iteratively removing outliers (sigma clipping).

    An extreme outlier widens the bounds enough to mask smaller ones, so trimming repeats until none
    remain. Each iteration aggregates the price counts of the categories that have not converged.
    """
    if z_threshold < 1:
        raise ValueError("Less than one deviation could drop every price of a category")
    priced_items = categorize_items(
        items.filter(col("price") > 0), products, categories
    )
    price_counts = materialize(_count_items_by_price(priced_items, "category"))
    category_stats = price_counts.groupBy("category").agg(
        F.sum("items").alias("item_count"),
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
    )
    return (
        union_all(_trim_outliers(price_counts, category_stats, z_threshold))
        .join(category_stats, "category")
        .select(
            "category",
            "item_count",
            (col("item_count") - col("kept_items")).alias("outlier_items"),
            "rounds",
            (col("mean_cents") / 100).alias("mean_price"),
            (col("least") * decimal_literal(0.01)).alias("min_price"),
            (col("greatest") * decimal_literal(0.01)).alias("max_price"),
        )
    )


def _trim_outliers(
    price_counts: DataFrame, bounds: DataFrame, z_threshold: float
) -> list[DataFrame]:
    """Trim the categories in ``bounds`` and return those that converged in each iteration."""
    low, high = col("low"), col("high")
    converged: list[DataFrame] = []
    while not converged or not bounds.isEmpty():
        trimmed_stats = materialize(
            price_counts.join(bounds.select("category", low, high), "category")
            .filter(col("cents").between(low, high))
            .groupBy("category")
            .agg(
                F.sum("items").alias("kept_items"),
                F.min("cents").alias("least"),
                F.max("cents").alias("greatest"),
                _outlier_bounds(col("items"), z_threshold).alias("plausible"),
            )
            .select("category", "kept_items", "least", "greatest", "plausible.*")
        )
        has_outliers = ((col("least") < low) | (col("greatest") > high)).eqNullSafe(
            True
        )
        converged.append(
            trimmed_stats.filter(~has_outliers)
            .withColumn("rounds", lit(len(converged)))
            .withColumnRenamed("mean", "mean_cents")
            .drop("low", "high")
        )
        bounds = trimmed_stats.filter(has_outliers)
    return converged
