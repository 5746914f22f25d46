"""Exact substring deduplication using suffix arrays built from a prefix-free parse.

1. Split each text into phrases at rolling-hash triggers, and count the phrases with a shuffle.
2. Discard substrings that contain a unique phrase, since they cannot repeat.
3. Partition the remaining suffixes by their first complete phrase, which equal substrings share.
   Each task builds suffix arrays for its part of the dictionary and of the parse, sorted up to
   the minimum repeat length, and combines them.

There are no false negatives. In each match, one phrase is compared by its 64-bit fingerprint and
all other bytes are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    length,
    lit,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from freightlens.llm.arrays import (
    TextBuffer,
    splitmix64_finalize,
    split_batches_by_bytes,
)
from freightlens.llm.batch_size import configure_arrow_batch_size
from freightlens.llm.exchange import (
    PACKED_SCHEMA,
    bucket_count,
    pack_records,
    find_duplicate_keys,
    unpack_records,
)
from freightlens.llm.expressions import select_document_bytes, text_or_empty
from freightlens.llm.prefix_free import (
    SPAN_DTYPE,
    PrefixFreeParse,
    ParseSettings,
    find_repeated_spans,
    mark_duplicate_junctions,
    explode_suffixes,
)
from freightlens.runtime import register_module_by_value
from freightlens.sources.staging import StagingArea

register_module_by_value(__name__)

HOT_PHRASE_THRESHOLD = 50_000
MAX_HOT_PHRASES = 1_000_000
SLICE_BYTES = 2 << 20


def find_repeats(
    documents: DataFrame,
    min_bytes: int = 100,
    hot_threshold: int = HOT_PHRASE_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document that contains repeated substrings.

    A byte is in a span if it belongs to a substring of ``min_bytes`` bytes that also occurs
    earlier: in a document with a smaller id, or at a lower offset in the same one. Spans are
    maximal, sorted pairs of byte offsets ``start`` and ``end``. Matches never cross documents.

    Null and short texts have no spans. Rows with a null id are ignored. Rows with the same id count
    as one document, not as duplicates of each other. Suffixes at a phrase with more than
    ``hot_threshold`` occurrences are partitioned individually, which reduces skew without
    affecting the result.
    """
    configure_arrow_batch_size(documents.sparkSession)
    settings = ParseSettings(min_bytes)
    texts = select_document_bytes(documents)
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0

    def extract_phrases(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            parse = PrefixFreeParse(TextBuffer(batch["text"], 2 * min_bytes), settings)
            yield parse.fingerprints, batch["doc_id"].to_numpy()[parse.owners]

    with StagingArea(documents.sparkSession, "repeats") as staging:
        phrases = find_duplicate_keys(
            texts, extract_phrases, 2 * total_bytes / settings.max_gap
        )
        # 32 fingerprint bits suffice from here on, since a collision only adds a candidate.
        phrases = staging.scratch(
            phrases.withColumn("key", shiftright("key", 32).cast("int"))
        )
        spans = staging.scratch(
            _find_repeats_by_suffix_sort(texts, phrases, settings, hot_threshold)
        )
        return staging.result(_merge_spans(spans))


def cut_repeats(
    documents: DataFrame,
    min_bytes: int = 100,
    hot_threshold: int = HOT_PHRASE_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``spans`` (see ``find_repeats``) and ``kept_bytes`` per row.

    A null text is treated as empty. ``kept_bytes`` may contain partial UTF-8 characters.
    """
    df = documents.select("doc_id", text_or_empty().cast("binary").alias("bytes"))
    return df.join(
        find_repeats(documents, min_bytes, hot_threshold), "doc_id", "left"
    ).select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        _remove_spans(col("bytes"), whole_characters=False)
        .cast("binary")
        .alias("kept_bytes"),
    )


def remove_repeats(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove repeated substrings from ``text``, preserving all other columns.

    A character is removed only if all its bytes are, so texts remain valid UTF-8. Fully duplicated
    documents are dropped. Null and empty texts, and rows with a null id, are left unchanged.
    """
    row = struct(documents["*"]).withField("text", col("text").cast("binary"))
    data = col("row.text")
    first_span = get("spans", 0)
    text = when(data.isNotNull(), _remove_spans(data, whole_characters=True))
    return (
        documents.select("doc_id", row.alias("row"))
        .join(find_repeats(documents, min_bytes), "doc_id", "left")
        .filter(
            first_span.isNull()
            | (first_span["end"] - first_span["start"] < length(data))
        )
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _find_repeats_by_suffix_sort(
    texts: DataFrame, phrases: DataFrame, settings: ParseSettings, hot_threshold: int
) -> DataFrame:
    """Return possibly overlapping repeat spans, given each document's repeated ``phrases``."""
    spark = texts.sparkSession
    total_occurrences = phrases.agg(F.sum("occurrences")).first()[0] or 0
    # This threshold guarantees fewer than MAX_HOT_PHRASES hot phrases.
    threshold = max(hot_threshold, total_occurrences / MAX_HOT_PHRASES)
    hot_phrases = (
        phrases.filter(col("occurrences") > threshold).select("key").toArrow()["key"]
    )
    hot_phrases_broadcast = spark.sparkContext.broadcast(hot_phrases.to_numpy())
    num_buckets = bucket_count(spark, total_occurrences * settings.junction.itemsize)

    def pack_batch(
        records: np.ndarray, shuffle_keys: np.ndarray, is_resolved: bool
    ) -> pa.RecordBatch:
        packed = pack_records(records, shuffle_keys, num_buckets)
        return packed.append_column("settled", pa.repeat(is_resolved, packed.num_rows))

    def map_to_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            parse = PrefixFreeParse(
                TextBuffer(batch["text"], 2 * settings.length), settings
            )
            repeated_keys = batch["phrases"].flatten().to_numpy()
            is_repeated = np.isin(_high_32_bits(parse.fingerprints), repeated_keys)
            for junctions, shuffle_keys in parse.junctions(
                is_repeated, batch["doc_id"].to_numpy()
            ):
                is_duplicate, spans = mark_duplicate_junctions(junctions, settings)
                is_hot = np.isin(
                    _high_32_bits(shuffle_keys), hot_phrases_broadcast.value
                )
                yield pack_batch(
                    spans, splitmix64_finalize(spans["doc_id"].astype(np.uint64)), True
                )
                yield pack_batch(
                    junctions[~is_duplicate & ~is_hot],
                    shuffle_keys[~is_duplicate & ~is_hot],
                    False,
                )
                yield pack_batch(
                    *explode_suffixes(junctions[~is_duplicate & is_hot], settings),
                    False,
                )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        is_resolved = bucket["settled"].to_numpy()
        junctions = unpack_records(bucket.filter(~is_resolved), settings.junction)
        spans = np.append(
            unpack_records(bucket.filter(is_resolved), SPAN_DTYPE),
            find_repeated_spans(junctions, settings),
        )
        sort_order = np.lexsort((spans["start"], spans["doc_id"]))
        return pa.table({name: spans[name][sort_order] for name in SPAN_DTYPE.names})

    phrases_by_doc = phrases.repartition("doc_id").groupBy("doc_id")
    return (
        texts.join(phrases_by_doc.agg(collect_list("key").alias("phrases")), "doc_id")
        .mapInArrow(map_to_buckets, f"{PACKED_SCHEMA}, settled boolean")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, "doc_id long, start int, end int")
    )


def _high_32_bits(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints.view(np.int64) >> 32).astype(np.int32)


def _merge_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = doc_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(cumulative_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_spans(data: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes of ``data`` outside the row's ``spans`` into a string."""
    spans = coalesce("spans", array())

    def concat_remaining(buffer: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(buffer)))
        if whole_characters:
            starts = transform(
                starts, lambda start: _align_to_char_boundary(buffer, start, -1)
            )
            ends = transform(ends, lambda end: _align_to_char_boundary(buffer, end, 1))
        segments = zip_with(
            starts, ends, lambda start, end: substring(buffer, start + 1, end - start)
        )
        return array_join(segments.cast("array<string>"), "")

    # Bind the value to a lambda argument, since every read of a binary column copies it in full.
    return transform(array(data), concat_remaining)[0]


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Move a byte offset in ``direction`` until it is on a UTF-8 character boundary."""

    def advance(position: Column, step: Column) -> Column:
        is_continuation = substring(data, position + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        return when(is_continuation, position + step).otherwise(position)

    return aggregate(array_repeat(lit(direction), 3), offset, advance)
