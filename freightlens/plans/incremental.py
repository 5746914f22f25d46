"""Incrementally apply the change feed to stored tables, rewriting only affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    explode,
    lit,
    when,
)

from freightlens.functions.arithmetic import weighted_sum
from freightlens.functions.orders import (
    truncate_to_day,
    is_active,
    has_purchase_timestamp,
    order_date,
)
from freightlens.operators.changes import (
    ORDER_VALUE_COLUMNS,
    snapshot_to_versions,
    get_latest_versions,
    version_struct,
)
from freightlens.operators.frames import is_broadcastable
from freightlens.operators.grain import (
    categorize_items,
    aggregate_items_per_order,
    to_order_grain,
)
from freightlens.runtime import materialize
from freightlens.sources.schemas import ORDERS
from freightlens.sources.versioned import (
    VersionedTable,
    month_partition,
    collect_partition_values,
)

ORPHAN_PARTITION = "without-order"


class OrderStore:
    """The latest version of every order, partitioned by purchase month.

    Merges are atomic and idempotent. The result does not depend on how the change feed is split
    into batches or on the order in which they are merged.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.table = VersionedTable(spark, base_dir, month_partition(order_date()))

    def load_snapshot(self, orders: DataFrame) -> None:
        """Overwrite the table with a deduplicated snapshot, recording each order's row count."""
        self.table.replace(
            snapshot_to_versions(to_order_grain(orders, *ORDER_VALUE_COLUMNS))
        )

    def read(self) -> DataFrame:
        """Return all orders with their latest update ID and timestamp (null if never updated)."""
        return self.table.read().select(*ORDERS.columns, "update_id", "changed_at")

    def merge(self, updates: DataFrame) -> set[str]:
        """Upsert orders, keeping the latest version of each, and return the rewritten months."""
        target = self.table.read()
        latest_updates = get_latest_versions(
            updates.withColumn("copies", lit(1).cast("bigint")).select(*target.columns)
        )
        stored_versions = target.select(
            "order_id",
            version_struct().alias("stored_version"),
            self.table.period.alias("stored_month"),
        )
        is_newer = col("stored_version").isNull() | (
            version_struct() > col("stored_version")
        )
        # For small batches, the semi join lets Spark filter the stored orders during the scan.
        matched = stored_versions.join(latest_updates, "order_id", "left_semi")
        upserts = materialize(
            latest_updates.join(matched, "order_id", "left").filter(is_newer)
        )
        affected_month = explode(
            array_compact(array("stored_month", self.table.period))
        )
        months = collect_partition_values(upserts, affected_month)
        if months:
            self._rewrite(months, upserts.select(*target.columns))
        return months

    def _rewrite(self, months: set[str], upserts: DataFrame) -> None:
        target = self.table.read(months)
        upsert_keys = upserts.select("order_id")
        if is_broadcastable(upsert_keys):
            # Broadcast the keys so that unchanged orders are rewritten without a shuffle.
            unchanged = target.join(broadcast(upsert_keys), "order_id", "left_anti")
            merged = unchanged.unionByName(self.table.by_period(upserts))
            self.table.replace(merged, months, arranged=True)
        else:
            unchanged = target.join(upsert_keys, "order_id", "left_anti")
            self.table.replace(unchanged.unionByName(upserts), months)

    def catch_up(self, updates: DataFrame) -> None:
        """Merge a backlog in batches by month received, to limit the work lost on failure."""
        received_month = month_partition(truncate_to_day("received_at"))
        for month in sorted(collect_partition_values(updates, received_month)):
            self.merge(updates.filter(received_month == month))


class CategoryDailyMart:
    """The daily category mart, maintained incrementally from an ``OrderStore``.

    Items are pre-aggregated by order and category, and partitioned by purchase month. A refresh
    reads only the changed partitions and the orphan items, which have no matching order yet.

    Both tables record the source version they were built from, so a refresh can determine which
    partitions are stale, even after a failure at any point or after several merges.
    """

    def __init__(self, orders: OrderStore, base_dir: str) -> None:
        self._orders = orders.table
        spark = orders.table.spark
        month = month_partition("order_date")
        partition_expr = when(col("copies").isNull(), ORPHAN_PARTITION).otherwise(month)
        self._lines = VersionedTable(spark, f"{base_dir}/order_lines", partition_expr)
        self.table = VersionedTable(spark, base_dir, month)

    def read(self) -> DataFrame:
        return self.table.read()

    def build(
        self, items: DataFrame, products: DataFrame, categories: DataFrame
    ) -> None:
        """Build the full mart. Required initially and whenever items or products change."""
        version = self._orders.current().number
        categorized = categorize_items(items, products, categories)
        lines = aggregate_items_per_order(categorized, "category", price="price")
        self._lines.replace(
            _enrich_order_lines(lines, self._orders.read()), source_version=version
        )
        self.refresh()

    def refresh(self) -> set[str]:
        """Recompute the months whose orders have changed, and return those months."""
        version, months = _get_changed_partitions(self._orders, self._lines)
        if months:
            partitions = months | {ORPHAN_PARTITION}
            lines = _enrich_order_lines(
                self._lines.read(partitions), self._orders.read(months)
            )
            self._lines.replace(lines, partitions, source_version=version)

        version, partitions = _get_changed_partitions(self._lines, self.table)
        months = partitions - {ORPHAN_PARTITION}
        if months or self.table.latest() is None:
            revenue = weighted_sum("price_sum", "copies")
            daily_metrics = (
                self._lines.read(months)
                .filter("is_demand")
                .groupBy("order_date", "category")
                .agg(count("*").alias("daily_orders"), revenue.alias("daily_revenue"))
            )
            self.table.replace(daily_metrics, months, source_version=version)
        return months


def _enrich_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join order lines to their current order attributes, which are null for orphan lines."""
    is_demand = (is_active() & has_purchase_timestamp()).alias("is_demand")
    order_attrs = orders.select(
        "order_id", order_date().alias("order_date"), "copies", is_demand
    )
    return lines.select("order_id", "category", "price_sum").join(
        order_attrs, "order_id", "left"
    )


def _get_changed_partitions(
    source: VersionedTable, target: VersionedTable
) -> tuple[int, set[str]]:
    """Return the version of ``source`` and its partitions changed since ``target`` was written."""
    current = source.current()
    processed_version = target.note("source_version")
    if processed_version is None:
        return current.number, set(current.folders)
    return current.number, current.periods_changed_since(
        source.version(processed_version)
    )
