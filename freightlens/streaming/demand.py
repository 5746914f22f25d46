"""Streaming jobs that incrementally update daily demand and anomaly scores from order items."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit, when
from pyspark.sql.types import StructType

from freightlens.models.anomalies import (
    DEFAULT_SETTINGS,
    AnomalyModel,
    AnomalySettings,
    total_demand_features,
)
from freightlens.operators.frames import filter_by_keys
from freightlens.operators.grain import categorize_items, deduplicate_items
from freightlens.operators.marts import get_dated_active_orders
from freightlens.sources.lookup import LookupKey
from freightlens.sources.staging import StagingArea
from freightlens.sources.versioned import (
    BatchLog,
    VersionedTable,
    month_partition,
    collect_partition_values,
)
from freightlens.streaming.base import MicroBatchJob, upsert_totals, is_batch_applied

SCORING_START = date(2018, 4, 1)

_SALE_SCHEMA = """
    order_id string, order_item_id int, order_date date, category string, price decimal(10,2)
"""


class CategoryDailyStream(MicroBatchJob):
    """Upserts daily orders and revenue per category from a stream of items.

    Items can be redelivered or arrive years late, so no watermark could safely evict them from
    Spark's state store. Sales are logged to shared storage instead. Each micro-batch looks up the
    purchase dates and previous sales of only its own orders, then adds the deltas to the mart.
    """

    def __init__(
        self, orders: DataFrame, products: DataFrame, categories: DataFrame, folder: str
    ) -> None:
        super().__init__(orders.sparkSession, folder)
        self._orders = orders
        self._products = products
        self._categories = categories
        order_key = LookupKey("order_id")
        sale_schema = StructType.fromDDL(_SALE_SCHEMA)
        self._order_dates = VersionedTable(
            self.spark, f"{folder}/order_dates", key=order_key
        )
        self._sales = BatchLog(self.spark, f"{folder}/sales", sale_schema, order_key)
        self.mart = VersionedTable(
            self.spark, f"{folder}/mart", month_partition("order_date")
        )

    def store_orders(self) -> None:
        """Write the purchase date of each active order to the lookup table.

        Runs automatically on the first start. Call it before a restart if the orders were reloaded.
        """
        self._order_dates.replace(get_dated_active_orders(self._orders).drop("copies"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.mart.latest() is None:
            self.store_orders()
            self.mart.replace(
                _compute_sales_deltas(self._sales.read(), self._sales.read())
            )
        return stream.select("order_id", "order_item_id", "product_id", "price")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if is_batch_applied(self.mart, batch_id):
            return
        with StagingArea(self.spark, "batch") as staging:
            items = staging.scratch(deduplicate_items(batch, "product_id", "price"))
            dated_items = items.join(self._order_dates.lookup(items), "order_id")
            products = filter_by_keys(self._products, items, "product_id")
            categorized_items = categorize_items(
                dated_items, products, self._categories
            )
            sales = self._sales.write(categorized_items, batch_id)
        if months := collect_partition_values(sales, self.mart.period):
            deltas = _compute_sales_deltas(
                sales, self._sales.lookup(sales, before=batch_id)
            )
            upsert_totals(
                self.mart, deltas, ["order_date", "category"], months, batch_id
            )

    def read(self) -> DataFrame:
        return self.mart.read()


def _compute_sales_deltas(sales: DataFrame, previous_sales: DataFrame) -> DataFrame:
    """Return order and revenue deltas per day and category, relative to ``previous_sales``."""
    return (
        sales.withColumn("is_new", lit(True))
        .unionByName(previous_sales.withColumn("is_new", lit(False)))
        .groupBy(*sales.columns)
        .agg(every("is_new").alias("is_new"))
        .groupBy("order_date", "category", "order_id")
        .agg(
            every("is_new").alias("is_first"),
            F.sum(when(col("is_new"), col("price"))).alias("revenue"),
        )
        .groupBy("order_date", "category")
        .agg(
            count_if("is_first").alias("daily_orders"),
            F.sum("revenue").alias("daily_revenue"),
        )
    )


class AnomalyScoringStream(MicroBatchJob):
    """Scores daily demand from ``first_day`` onward with a persisted model as items arrive.

    Features use a 30-day lookback window, so the stream must start at least 30 days earlier. A
    late-arriving item changes its own day and the features of subsequent days, so all scores
    (one row per calendar day) are recomputed after each micro-batch.
    """

    def __init__(
        self, demand: CategoryDailyStream, first_day: date = SCORING_START
    ) -> None:
        super().__init__(demand.spark, demand.folder)
        self._demand = demand
        self._first_day = first_day
        self._trees = VersionedTable(self.spark, f"{self.folder}/model_trees")
        self._calibration = VersionedTable(
            self.spark, f"{self.folder}/model_calibration"
        )
        self.scores = VersionedTable(self.spark, f"{self.folder}/scores")

    def fit_once(
        self, category_daily: DataFrame, settings: AnomalySettings = DEFAULT_SETTINGS
    ) -> None:
        """Fit a model on the days before ``first_day`` and save it, unless one already exists."""
        if self._calibration.latest() is None:
            features = total_demand_features(category_daily)
            model = AnomalyModel.fit(
                features.filter(col("order_date") < self._first_day), settings
            )
            self._trees.replace(model.trees)
            self._calibration.replace(model.calibration)

    def prepare(self, stream: DataFrame) -> DataFrame:
        items = self._demand.prepare(stream)
        if self.scores.latest() is None:
            self._score_days()
        return items

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._demand.apply_batch(batch, batch_id)
        self._score_days()

    def _score_days(self) -> None:
        model = AnomalyModel(self._calibration.read(), self._trees.read())
        features = total_demand_features(self._demand.read())
        scored = model.score(features.filter(col("order_date") >= self._first_day))
        self.scores.replace(
            scored.select(
                "order_date",
                "daily_orders",
                "deviation_pct",
                "raw_score",
                "threshold",
                "is_anomaly",
            )
        )

    def read(self) -> DataFrame:
        return self.scores.read()
