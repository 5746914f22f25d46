"""Streaming hourly counts of order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, hour, unix_date
from pyspark.sql.types import StructType

from freightlens.functions.orders import (
    SECONDS_PER_HOUR,
    truncate_to_day,
    truncate_to_hour,
    seconds_between,
)
from freightlens.sources.lookup import LookupKey
from freightlens.sources.schemas import ORDER_UPDATES
from freightlens.sources.staging import StagingArea
from freightlens.sources.versioned import (
    BatchLog,
    VersionedTable,
    month_partition,
    collect_partition_values,
)
from freightlens.streaming.base import MicroBatchJob, upsert_totals, is_batch_applied


class StatusActivityStream(MicroBatchJob):
    """Counts on-time and late updates by event hour and status; late ones also go to a side table.

    There is no watermark, so updates may arrive out of order and duplicates after any delay. Seen
    IDs are indexed by event hour, which duplicates share, so a batch only looks up its own hours.
    """

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = 24
    ) -> None:
        super().__init__(spark, folder)
        delay_seconds = seconds_between("changed_at", "received_at")
        self._is_late = delay_seconds > late_after_hours * SECONDS_PER_HOUR
        epoch_hour = 24 * unix_date(truncate_to_day("changed_at")) + hour("changed_at")
        seen_schema = StructType(
            [ORDER_UPDATES.schema[name] for name in ("update_id", "changed_at")]
        )
        self._seen = BatchLog(
            spark, f"{folder}/seen", seen_schema, LookupKey("update_id", epoch_hour)
        )
        self.late_updates = BatchLog(
            spark, f"{folder}/late_updates", ORDER_UPDATES.schema
        )
        self.hours = VersionedTable(
            spark, f"{folder}/hours", month_partition(truncate_to_day("hour_start"))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.hours.latest() is None:
            self.hours.replace(self._count(self.late_updates.read()))
        return stream.select(*ORDER_UPDATES.columns)

    def _count(self, updates: DataFrame) -> DataFrame:
        return updates.groupBy(
            truncate_to_hour("changed_at").alias("hour_start"), "order_status"
        ).agg(
            count_if(~self._is_late).alias("timely_updates"),
            count_if(self._is_late).alias("late_updates"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(self.hours, batch_id):
            return
        with StagingArea(self.spark, "batch") as staging:
            updates = staging.scratch(batch_df.distinct())
            seen_updates = self._seen.lookup(updates, before=batch_id)
            new_updates = staging.scratch(
                updates.join(seen_updates, "update_id", "left_anti")
            )
            if months := collect_partition_values(
                new_updates, month_partition(truncate_to_day("changed_at"))
            ):
                self._seen.write(new_updates, batch_id)
                self.late_updates.write(new_updates.filter(self._is_late), batch_id)
                group_keys = ["hour_start", "order_status"]
                upsert_totals(
                    self.hours, self._count(new_updates), group_keys, months, batch_id
                )

    def read(self) -> DataFrame:
        return self.hours.read()
