"""Reports that run the corpus operators on a directory of Parquet tables."""

from __future__ import annotations

from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
)

from freightlens.llm.chats import format_chats
from freightlens.llm.language_id import fit_language_model, identify_languages
from freightlens.llm.license_templates import BASE_PHRASES, NOTICES
from freightlens.llm.licenses import scan_licenses
from freightlens.llm.minhash import MinHash
from freightlens.llm.mixing import Mix, MixSettings, mix_sources
from freightlens.llm.near_duplicates import near_duplicate_groups
from freightlens.llm.neighbours import nearest_neighbours
from freightlens.llm.packing import pack_documents
from freightlens.llm.quality import fit_and_evaluate_quality
from freightlens.llm.repeats import cut_repeats
from freightlens.llm.toxicity import score_toxicity
from freightlens.sources.tables import table_path


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, with the positions of base phrases."""
    scanned = scan_licenses(_read(spark, data_dir, "documents"), BASE_PHRASES + NOTICES)
    spans = col("spans")
    base_spans = F.filter(
        spans, lambda s: (s["template"] < len(BASE_PHRASES)) & (s["similarity"] == 1)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).cast("long").alias("first_word"),
        array_max(base_spans["start"]).cast("long").alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        coalesce(array_max(spans["similarity"]), lit(0.0)).alias("score"),
    )


def standard_mix(documents: DataFrame) -> Mix:
    """Build a mix 1.5 times the size of the corpus, cycling through source weights 3, 1, 2."""
    return mix_sources(
        documents, lambda _: cycle((3, 1, 2)), MixSettings(share=1.5, max_epochs=2)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count in the standard mix, with its source's target."""
    mix = standard_mix(_read(spark, data_dir, "documents"))
    sampled_sizes = mix.draws.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    report = mix.sizes.join(sampled_sizes, "doc_id", "left").fillna(0, "taken")
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels."""
    held_out = _fold_id(5) == 0
    train_labels = _read(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(_read(spark, data_dir, "documents"), train_labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join("terms", ",").alias("terms"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the corpus-fitted filter."""
    return fit_and_evaluate_quality(_read(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = _read(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0))
    return neighbours.withColumnRenamed("distance", "score")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 85% similarity on three-word shingles."""
    minhash = MinHash(shingle_words=3, threshold=0.85)
    groups = near_duplicate_groups(_read(spark, data_dir, "documents"), minhash)
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = _read(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with a checksum."""
    return pieces.select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "copy"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in packed sequences of 1,024 tokens."""
    return piece_digests(pack_documents(_read(spark, data_dir, "documents")))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training text of every conversation that is not a prefix of another."""
    chats = format_chats(_read(spark, data_dir, "conversations"))
    return chats.select(
        *("conv_id", "part", "n_turns", "n_copies", "text"),
        _total_length("trained_spans").alias("trained_chars"),
        to_json("trained_spans").alias("trained_spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes in repeats of 100+ bytes, with a digest of the remainder."""
    return cut_repeats(_read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_length("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def reference_sql(name: str) -> str:
    """Load the DuckDB reference query for the report columns that can be expressed in SQL."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _total_length(spans_col: str) -> Column:
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
