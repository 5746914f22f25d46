"""Look up a batch's keys in a large stored table without shuffling that table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import pmod, xxhash64

from freightlens.operators.frames import filter_by_keys

SLOT_COLUMN = "slot"
NUM_HASH_SLOTS = 65_536
ROW_GROUP_BYTES = 4 * 2**20
#: A batch with more slots than this touches most row groups, so a pushdown filter gains little.
MAX_FILTER_SLOTS = 4_096


class LookupKey:
    """A table's lookup column and the ``slot`` expression that the table is sorted by.

    Rows with equal keys must have the same integer slot, which defaults to a hash of the key.
    Predicate pushdown then skips the Parquet row groups that contain none of a batch's slots.
    """

    def __init__(self, column: str, slot: Column | None = None) -> None:
        self._column = column
        self._slot = (
            pmod(xxhash64(column), NUM_HASH_SLOTS) if slot is None else slot
        ).cast("int")

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        rebalanced_df = rows.withColumn(SLOT_COLUMN, self._slot).hint(
            "rebalance", SLOT_COLUMN
        )
        writer = rebalanced_df.sortWithinPartitions(SLOT_COLUMN).write
        return writer.option("parquet.block.size", ROW_GROUP_BYTES)

    def find(self, table_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        slots = [
            row[0]
            for row in keys_df.select(self._slot).distinct().take(MAX_FILTER_SLOTS + 1)
        ]
        if len(slots) <= MAX_FILTER_SLOTS and None not in slots:
            table_df = table_df.filter(
                f"{SLOT_COLUMN} IN ({', '.join(map(str, slots)) or 'NULL'})"
            )
        return filter_by_keys(table_df.drop(SLOT_COLUMN), keys_df, self._column)
