"""Join low-score reviews to late deliveries for customer service follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from freightlens.functions.orders import (
    DELIVERY_COL,
    LOW_REVIEW_SCORES,
    SECONDS_PER_DAY,
    is_delivered,
    is_late,
    order_columns,
    seconds_between,
)
from freightlens.runtime import session_settings
from freightlens.streaming.base import build_checkpointed_writer, thin_copies

REVIEW_ANSWER_COLUMN = "review_answer_timestamp"
#: Salt buckets for the join key, to mitigate skew from orders with many reviews.
NUM_SALT_BUCKETS = 8
#: State is never evicted, so keep it on disk in RocksDB regardless of the session default.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MATCH_SCHEMA = f"""
    order_id string, review_id string, review_score smallint, {REVIEW_ANSWER_COLUMN} timestamp_ntz, days_late int
"""


def late_order_reviews(
    orders: DataFrame, reviews: DataFrame, within_days: int = 30
) -> DataFrame:
    """Return low-score reviews answered within ``within_days`` days of their order's late delivery.

    Supports batch and streaming DataFrames. No watermark is set because either side can arrive
    arbitrarily late; state holds only late orders and low-score reviews, without the review text.
    """
    late_orders = (
        orders.filter(is_delivered() & is_late())
        .select("order_id", *order_columns(DELIVERY_COL, "days_late"))
        .transform(thin_copies)
        .distinct()
        .withColumn("salt", explode(lit(list(range(NUM_SALT_BUCKETS)))))
    )
    low_score_reviews = (
        reviews.filter(
            col("review_score").isin(*LOW_REVIEW_SCORES)
            & col(REVIEW_ANSWER_COLUMN).isNotNull()
        )
        .select("order_id", "review_id", "review_score", REVIEW_ANSWER_COLUMN)
        .transform(thin_copies)
        .distinct()
        .withColumn("salt", pmod(F.hash("review_id"), lit(NUM_SALT_BUCKETS)))
    )
    return (
        low_score_reviews.join(late_orders, ["order_id", "salt"])
        .filter(
            F.abs(seconds_between(DELIVERY_COL, REVIEW_ANSWER_COLUMN))
            <= within_days * SECONDS_PER_DAY
        )
        .select(
            "order_id", "review_id", "review_score", REVIEW_ANSWER_COLUMN, "days_late"
        )
    )


class LateOrderReviewsStream:
    """Appends each match to a Parquet table exactly once, whichever side arrives first."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._matches = f"{folder}/matches"

    def start(
        self, orders: DataFrame, reviews: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        writer = build_checkpointed_writer(
            late_order_reviews(orders, reviews), self.folder, trigger_interval
        )
        with session_settings(reviews.sparkSession, ROCKSDB_STATE_STORE_CONF):
            return writer.start(self._matches, format="parquet")

    def read(self) -> DataFrame:
        return self.spark.read.schema(_MATCH_SCHEMA).parquet(self._matches)
