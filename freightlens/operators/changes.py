"""Transformations for the order change feed (CDC), where each row is a full post-update image.

Versions are ordered by ``changed_at`` and then ``update_id``, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from freightlens.functions.orders import (
    truncate_to_hour,
    seconds_to_days,
    seconds_between,
)
from freightlens.sources.schemas import ORDERS

VERSION_COLUMNS = ("changed_at", "update_id")
ORDER_VALUE_COLUMNS = tuple(name for name in ORDERS.columns if name != "order_id")


def snapshot_to_versions(orders: DataFrame) -> DataFrame:
    """Add null version columns to snapshot rows so that they sort before every update."""
    return orders.withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("bigint"),
        }
    )


def version_struct(*value_cols: str) -> Column:
    """Build a struct that sorts by version, so that ``max`` selects the latest row."""
    return struct(*VERSION_COLUMNS, *value_cols)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order, using partial aggregation before the shuffle."""
    value_cols = [
        name for name in versions.columns if name not in ("order_id", *VERSION_COLUMNS)
    ]
    return (
        versions.groupBy("order_id")
        .agg(F.max(version_struct(*value_cols)).alias("latest"))
        .select("order_id", "latest.*")
        .select(*versions.columns)
    )


def status_history(updates: DataFrame) -> DataFrame:
    """Build each order's SCD Type 2 status periods, numbered from 1, with their duration in days.

    To limit skew, windows over the updates are partitioned by order and hour. Status runs are
    detected within each hour, then a one-row summary per hour propagates the status, period number
    and next period start across hour boundaries.
    """
    status = col("order_status")
    changed_at = col("changed_at")
    window = Window.partitionBy("order_id", "hour").orderBy(*VERSION_COLUMNS)
    starts_run = (row_number().over(window) == 1) | ~status.eqNullSafe(
        lag(status).over(window)
    )
    runs = (
        updates.select("order_id", *VERSION_COLUMNS, status)
        .distinct()
        .withColumn("hour", truncate_to_hour(changed_at))
        .withColumn("starts_run", starts_run)
        .filter("starts_run")
        .withColumns(
            {
                "run_no": row_number().over(window),
                "run_end": lead(changed_at).over(window),
            }
        )
    )
    valid_to = coalesce("run_end", "next_period_start")
    return (
        runs.join(_compute_hour_boundary_state(runs), ["order_id", "hour"])
        .filter(col("run_no") > col("continued_runs"))
        .select(
            "order_id",
            (col("periods_before") + col("run_no") - col("continued_runs")).alias(
                "period_no"
            ),
            status,
            changed_at.alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            seconds_to_days(seconds_between(changed_at, valid_to)).alias(
                "days_in_status"
            ),
        )
    )


def _compute_hour_boundary_state(runs: DataFrame) -> DataFrame:
    """Compute the state needed to merge status runs across hours, one row per order and hour.

    ``continued_runs`` is 1 if the hour's first run has the same status as the preceding run.
    """
    hourly_summary = runs.groupBy("order_id", "hour").agg(
        count("*").alias("runs"),
        min_by("order_status", "run_no").alias("first_status"),
        max_by("order_status", "run_no").alias("last_status"),
        F.min("changed_at").alias("first_run_start"),
        F.min("run_end").alias("second_run_start"),
    )
    order_window = Window.partitionBy("order_id").orderBy("hour")
    later_hours_window = (
        Window.partitionBy("order_id")
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_status = col("first_status").eqNullSafe(
        lag("last_status").over(order_window)
    )
    is_continuation = (row_number().over(order_window) > 1) & is_same_status
    new_periods = col("runs") - col("continued_runs")
    first_period_start = when(
        col("continued_runs") == 0, col("first_run_start")
    ).otherwise(col("second_run_start"))
    return hourly_summary.withColumn(
        "continued_runs", is_continuation.cast("int")
    ).select(
        "order_id",
        "hour",
        "continued_runs",
        (F.sum(new_periods).over(order_window) - new_periods).alias("periods_before"),
        F.min(first_period_start).over(later_hours_window).alias("next_period_start"),
    )
