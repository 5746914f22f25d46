"""Read numbered CSV lines from files or from text blocks stored in a table.

Both readers return ``source_table``, ``file_name``, ``line_no`` (zero-based) and ``line``, plus the
``quote_state_flags`` columns. Lines are split on LF and keep any trailing CR. They are staged so
that the source is read only once and line numbers remain stable after executor loss.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
)

from freightlens.operators.frames import union_all
from freightlens.operators.ordering import with_exclusive_running_total
from freightlens.sources.csv_records import FILE_KEYS, quote_state_flags
from freightlens.sources.staging import StagingArea

BLOCK_IDS_PER_BUCKET = 16_384


def read_file_lines(
    spark: SparkSession,
    paths_by_table: Mapping[str, Sequence[str]],
    staging: StagingArea,
) -> DataFrame:
    """Read lines from each table's files or directories. Non-gzip files are read in splits."""
    raw_lines_df = union_all(
        spark.read.text(
            [_escape_glob(path) for path in table_paths], lineSep="\n"
        ).select(
            lit(table).alias("source_table"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            col("value").alias("line"),
        )
        for table, table_paths in paths_by_table.items()
    )
    position = monotonically_increasing_id().alias("position")
    lines_df = staging.scratch(
        raw_lines_df.select("*", position, *quote_state_flags(col("line")))
    )

    split_start_line = F.sum("lines").over(
        Window.partitionBy(*FILE_KEYS).orderBy("split")
    ) - col("lines")
    offsets_df = (
        lines_df.groupBy(*FILE_KEYS, "split")
        .agg(count("*").alias("lines"), F.min("position").alias("first"))
        .select(*FILE_KEYS, "split", (split_start_line - col("first")).alias("shift"))
    )
    return (
        lines_df.join(staging.scratch(offsets_df), [*FILE_KEYS, "split"])
        .withColumn("line_no", col("position") + col("shift"))
        .drop("split", "position", "shift")
    )


def split_blocks_into_lines(blocks_df: DataFrame, staging: StagingArea) -> DataFrame:
    """Reconstruct each file's lines from ``block_text`` chunks ordered by ``block_id``."""
    fragments = split("block_text", "\n")
    bucket = expr(f"block_id div {BLOCK_IDS_PER_BUCKET}")
    offsets_df = with_exclusive_running_total(
        blocks_df, FILE_KEYS, bucket, col("block_id"), size(fragments) - 1
    )
    line = array_join(
        sort_array(collect_list(struct("block_id", "piece")))["piece"], ""
    )
    lines_df = (
        offsets_df.select(
            *(*FILE_KEYS, "block_id", "total_before", size(fragments).alias("pieces")),
            posexplode(fragments).alias("index", "piece"),
        )
        # Drop the empty fragment after a block's trailing newline; it is not a line.
        .filter((col("piece") != "") | (col("index") < col("pieces") - 1))
        .groupBy(*FILE_KEYS, (col("total_before") + col("index")).alias("line_no"))
        .agg(line.alias("line"))
    )
    return staging.scratch(lines_df.select("*", *quote_state_flags(col("line"))))


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)
