"""Reports on the latest version of each order, updated incrementally from the change feed.

The initial orders snapshot is written once and never rewritten; changes are appended to it. Each
micro-batch looks up only its own orders to determine their before and after states.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, stack, trunc, when

from freightlens.functions.arithmetic import percentage, rounded_ratio, weighted_sum
from freightlens.functions.orders import (
    DELIVERY_COL,
    OPEN_STATUSES,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_COL,
    SECONDS_PER_DAY,
    truncate_to_day,
    has_status,
    is_canceled,
    is_delivered,
    is_on_time,
    lead_seconds,
    order_columns,
)
from freightlens.operators.changes import (
    snapshot_to_versions,
    get_latest_versions,
    version_struct,
)
from freightlens.operators.frames import filter_by_keys
from freightlens.sources.lookup import LookupKey
from freightlens.sources.staging import StagingArea
from freightlens.sources.versioned import (
    BatchLog,
    VersionedTable,
    collect_partition_values,
)
from freightlens.streaming.base import MicroBatchJob, is_batch_applied

TRACKED_COLUMNS = ("order_status", PURCHASE_COL, DELIVERY_COL, ESTIMATED_DELIVERY_COL)
SNAPSHOT_BATCH_ID = -1


class OrderVersionLog:
    """Append-only log of order versions, initialized from the snapshot."""

    def __init__(self, orders: DataFrame, folder: str) -> None:
        self._snapshot = snapshot_to_versions(
            orders.select("order_id", *TRACKED_COLUMNS)
        )
        schema = self._snapshot.schema
        self._log = BatchLog(orders.sparkSession, folder, schema, LookupKey("order_id"))

    def record_snapshot(self) -> DataFrame:
        """Log and return the deduplicated snapshot, so source reloads cannot affect the metrics."""
        return self._log.write(self._snapshot.distinct(), SNAPSHOT_BATCH_ID)

    def record(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Log a batch of updates and return the changed orders as ``before`` and ``after`` structs.

        ``before`` is null for a new order. Duplicate and stale updates produce no changes.
        """
        latest_updates = get_latest_versions(updates.select(self._snapshot.columns))
        incoming = self._log.write(latest_updates, batch_id)
        versions = (
            self._log.lookup(incoming, before=batch_id)
            .withColumn("is_earlier", lit(True))
            .unionByName(incoming, allowMissingColumns=True)
        )
        version = version_struct(*TRACKED_COLUMNS)
        return (
            versions.groupBy("order_id")
            .agg(
                F.max(when(col("is_earlier"), version)).alias("before"),
                F.max(version).alias("after"),
            )
            .filter(~col("before").eqNullSafe(col("after")))
        )


class MonthlyFulfillmentStream(MicroBatchJob):
    """Maintains monthly fulfillment metrics. Each change retracts the order's previous version."""

    def __init__(self, orders: DataFrame, folder: str) -> None:
        super().__init__(orders.sparkSession, folder)
        self._versions = OrderVersionLog(orders, f"{folder}/changes")
        self.months = VersionedTable(self.spark, f"{folder}/months")

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.months.latest() is None:
            orders = self._versions.record_snapshot()
            self.months.replace(
                _aggregate_monthly_metrics(_compute_monthly_deltas(orders, lit(1)))
            )
        return stream

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_applied(self.months, batch_id):
            return
        unpivot_expr = stack(lit(2), lit(-1), "before", lit(1), "after").alias(
            "sign", "version"
        )
        signed_versions = (
            self._versions.record(batch, batch_id)
            .select(unpivot_expr)
            .filter(col("version").isNotNull())
            .select("sign", "version.*")
        )
        deltas = _compute_monthly_deltas(signed_versions, col("sign"))
        current_totals = self.months.read().select(deltas.columns)
        self.months.replace(
            _aggregate_monthly_metrics(current_totals.unionByName(deltas)),
            batch_id=batch_id,
        )

    def read(self) -> DataFrame:
        return self.months.read().drop("timed_orders", "lead_seconds")


def _compute_monthly_deltas(orders: DataFrame, sign: Column) -> DataFrame:
    """Return deltas to the monthly totals. A ``sign`` of 1 adds an order and -1 retracts it."""

    def signed_count_if(condition: Column) -> Column:
        return F.sum(when(condition, sign).otherwise(0))

    return orders.groupBy(*order_columns("order_month")).agg(
        F.sum(sign).alias("total_orders"),
        signed_count_if(is_delivered()).alias("delivered_orders"),
        signed_count_if(is_canceled()).alias("canceled_orders"),
        signed_count_if(is_on_time()).alias("on_time_orders"),
        signed_count_if(lead_seconds().isNotNull()).alias("timed_orders"),
        weighted_sum(lead_seconds(), sign).alias("lead_seconds"),
    )


def _aggregate_monthly_metrics(partial_totals: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in partial_totals.columns
        if name != "order_month"
    ]
    avg_lead_days = rounded_ratio(
        "lead_seconds", col("timed_orders") * SECONDS_PER_DAY, 1
    )
    return (
        partial_totals.groupBy("order_month")
        .agg(*sum_exprs)
        .filter(col("total_orders") > 0)
        .withColumn(
            "on_time_rate_pct", percentage("on_time_orders", "delivered_orders")
        )
        .withColumn("avg_lead_time_days", avg_lead_days)
    )


class OverdueOrdersStream(MicroBatchJob):
    """Tracks open orders that are past their estimated delivery date.

    The as-of date (``today``) is the latest event date seen, so replays are deterministic. All open
    orders are stored, partitioned by estimated delivery week, and filtered by that date on read.
    Orders thus become overdue without a rewrite, and a batch overwrites only affected partitions.
    """

    def __init__(self, orders: DataFrame, folder: str) -> None:
        super().__init__(orders.sparkSession, folder)
        self._versions = OrderVersionLog(orders, f"{folder}/changes")
        week_partition = trunc(ESTIMATED_DELIVERY_COL, "week").cast("string")
        self.open_orders = VersionedTable(
            self.spark, f"{folder}/open_orders", week_partition
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.open_orders.latest() is None:
            self.open_orders.replace(
                _filter_open_orders(self._versions.record_snapshot())
            )
        return stream

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        table = self.open_orders
        max_event_date = batch.agg(F.max(truncate_to_day("changed_at"))).first()[0]
        if max_event_date is None or is_batch_applied(table, batch_id):
            return
        with StagingArea(self.spark, "batch") as staging:
            changed_orders = staging.scratch(self._versions.record(batch, batch_id))
            open_before, open_after = (
                _filter_open_orders(changed_orders.select("order_id", f"{version}.*"))
                for version in ("before", "after")
            )
            affected_weeks = collect_partition_values(
                open_before.union(open_after), table.period
            )
            unchanged_orders = filter_by_keys(
                table.read(affected_weeks), changed_orders, "order_id", "left_anti"
            )
            table.replace(
                unchanged_orders.unionByName(table.by_period(open_after)),
                affected_weeks,
                arranged=True,
                batch_id=batch_id,
                today=max(max_event_date, self._today() or date.min).isoformat(),
            )

    def _today(self) -> date | None:
        stored_date = self.open_orders.note("today")
        return date.fromisoformat(stored_date) if stored_date else None

    def read(self) -> DataFrame:
        as_of_date = lit(self._today()).cast("date")
        past_due = self.open_orders.read().filter(
            col(ESTIMATED_DELIVERY_COL) < as_of_date
        )
        return past_due.withColumn(
            "days_overdue", datediff(as_of_date, ESTIMATED_DELIVERY_COL)
        )


def _filter_open_orders(orders: DataFrame) -> DataFrame:
    is_open = (
        has_status(*OPEN_STATUSES)
        & col(DELIVERY_COL).isNull()
        & col(ESTIMATED_DELIVERY_COL).isNotNull()
    )
    return orders.filter(is_open).select(
        "order_id", "order_status", ESTIMATED_DELIVERY_COL
    )
