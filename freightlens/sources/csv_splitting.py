"""Distributed assembly of lines into CSV records, with the same parsing rule for any file size.

Each line is one record, unless it opens a quoted field that a later line closes and the combined
text is validly quoted. Otherwise the opening line remains a single-line record and is rejected for
invalid quoting, and later lines are parsed normally. A stray quote never corrupts other records.

Finding record boundaries only requires sorting a few flags for the lines that contain quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lag,
    least,
    left,
    length,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from freightlens.operators.frames import is_broadcastable, null_safe_join
from freightlens.sources.csv_records import FILE_KEYS, list_source_tables
from freightlens.sources.staging import StagingArea

#: A quote that is still open after this many lines is treated as unterminated.
MAX_RECORD_LINES = 100_000
#: Lines per zone, the bucket of a file that one task sorts. Does not affect the output.
LINES_PER_ZONE = 1_000_000
#: Lines covered by one row of the page index. Does not affect the output.
LINES_PER_PAGE = 4_096


def assemble_records(lines: DataFrame, staging: StagingArea) -> DataFrame:
    """Return each record's file keys, first line (``record_no``), ``record_text`` and ``n_lines``."""
    page_index = staging.scratch(_build_page_index(_find_multiline_records(lines)))
    # Skip the join for tables that have no multiline records.
    has_multiline_records = col("source_table").isin(list_source_tables(page_index))
    lines = lines.select(*FILE_KEYS, "line_no", "line")

    def to_single_line_records(df: DataFrame) -> DataFrame:
        return df.select(*FILE_KEYS, "line_no", "line", lit(1).cast("long"))

    tagged_lines = _with_record_no(lines.filter(has_multiline_records), page_index)
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    return (
        tagged_lines.filter(col("record_no").isNotNull())
        .groupBy(*FILE_KEYS, "record_no")
        .agg(
            array_join(sorted_lines, "\n").alias("record_text"),
            count("*").alias("n_lines"),
        )
        .union(to_single_line_records(tagged_lines.filter(col("record_no").isNull())))
        .union(to_single_line_records(lines.filter(~has_multiline_records)))
        .withColumn("record_text", strip_carriage_return(col("record_text")))
    )


def strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _with_record_no(lines: DataFrame, page_index: DataFrame) -> DataFrame:
    """Add ``record_no``, the first line of each line's record; null for single-line records."""
    # Pick the join strategy explicitly: Spark uses compressed file sizes, and broadcasts cannot spill.
    page_index = (
        broadcast(page_index)
        if is_broadcastable(page_index)
        else page_index.hint("merge")
    )
    line_no = col("line_no")
    return (
        null_safe_join(
            lines.withColumn("page", _page_start(line_no)),
            page_index,
            [*FILE_KEYS, "page"],
            "left",
        )
        .withColumn(
            "record_no", line_no - try_element_at("lines_before", _page_offset(line_no))
        )
        .select(*lines.columns, "record_no")
    )


def _build_page_index(records: DataFrame) -> DataFrame:
    """Build one row per file ``page`` that overlaps ``records``, keyed by the page's first line.

    ``lines_before`` maps each record line's offset in the page to its offset in the record. This
    takes eight bytes per line, whereas one row per line would repeat the file path.
    """
    first_line = col("record_no")
    last_line = col("last_line")
    page = col("page")

    def build_offset_entries(record: Column) -> Column:
        start = greatest(record.record_no, page)
        end = least(record.last_line, page + LINES_PER_PAGE - 1)
        return transform(
            sequence(start, end),
            lambda line_no: struct(
                _page_offset(line_no), (line_no - record.record_no).cast("int")
            ),
        )

    exploded_pages = explode(
        sequence(_page_start(first_line), _page_start(last_line), lit(LINES_PER_PAGE))
    )
    lines_before = map_from_entries(flatten(transform("records", build_offset_entries)))
    return (
        records.withColumn("page", exploded_pages)
        .groupBy(*FILE_KEYS, "page")
        .agg(collect_list(struct(first_line, last_line)).alias("records"))
        .select(*FILE_KEYS, "page", lines_before.alias("lines_before"))
    )


def _page_start(line_no: Column) -> Column:
    return line_no - _page_offset(line_no)


def _page_offset(line_no: Column) -> Column:
    return pmod(line_no, LINES_PER_PAGE).cast("int")


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the first line (``record_no``) and ``last_line`` of every multiline record.

    A *marker* is a line that an open quoted field cannot continue past. A *chain* is a run of
    markers that each close the quote opened by the previous one. A line cannot both end one record
    and start another, so every second marker in a chain ends a record. Markers are numbered within
    zones (buckets of lines), and one summary row per zone carries chains across zone boundaries.
    """
    zone_window = Window.partitionBy(*FILE_KEYS, "zone").orderBy("line_no")
    markers = (
        lines.filter(col("closes").isNotNull())
        .select(
            *FILE_KEYS, "line_no", struct("line_no", "opens", "closes").alias("mark")
        )
        .withColumn("zone", expr(f"line_no div {LINES_PER_ZONE}"))
        .withColumn("number", row_number().over(zone_window))
        .withColumn("previous", lag("mark").over(zone_window))
    )
    starts_chain = (col("number") > 1) & ~_closes_previous_quote(
        col("mark"), col("previous")
    )
    markers = markers.withColumn(
        "chain", F.max(when(starts_chain, col("number"))).over(zone_window)
    )

    opening_marker = coalesce("previous", "mark_before")
    chain_offset = col("number") - coalesce("chain", "chain_at_start")
    return (
        null_safe_join(
            markers, _compute_bucket_boundaries(markers), [*FILE_KEYS, "zone"]
        )
        .filter(chain_offset % 2 == 1)
        .select(
            *FILE_KEYS,
            opening_marker["line_no"].alias("record_no"),
            col("line_no").alias("last_line"),
        )
    )


def _compute_bucket_boundaries(markers: DataFrame) -> DataFrame:
    """Return each zone's preceding marker and the zone-relative start of its first marker's chain."""
    file_window = Window.partitionBy(*FILE_KEYS).orderBy("zone")
    preceding_zones = file_window.rowsBetween(Window.unboundedPreceding, -1)
    inherited_chain_start = F.max(col("marks_before") + col("last_chain")).over(
        preceding_zones
    )
    starts_chain = ~_closes_previous_quote(col("first"), col("mark_before"))
    return (
        markers.groupBy(*FILE_KEYS, "zone")
        .agg(
            count("*").alias("marks"),
            F.min("mark").alias("first"),
            F.max("mark").alias("last"),
            F.max("chain").alias("last_chain"),
        )
        .withColumn("mark_before", lag("last").over(file_window))
        .withColumn("marks_before", F.sum("marks").over(file_window) - col("marks"))
        .withColumn("last_chain", coalesce("last_chain", when(starts_chain, 1)))
        .withColumn("inherited", inherited_chain_start - col("marks_before"))
        .select(
            *(*FILE_KEYS, "zone", "mark_before"),
            when(starts_chain, 1).otherwise(col("inherited")).alias("chain_at_start"),
        )
    )


def _closes_previous_quote(marker: Column, previous: Column) -> Column:
    within_line_limit = marker["line_no"] - previous["line_no"] < MAX_RECORD_LINES
    return (previous["opens"] & marker["closes"] & within_line_limit).eqNullSafe(True)
