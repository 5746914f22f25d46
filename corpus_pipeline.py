"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous one. Intermediate results are checkpointed to
Parquet, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from freightlens.llm.language_id import fit_language_model, filter_by_language_score
from freightlens.llm.near_duplicates import drop_near_duplicates
from freightlens.llm.packing import pack_documents
from freightlens.llm.queries import standard_mix
from freightlens.llm.repeats import remove_repeats
from freightlens.sources.staging import StagingArea
from freightlens.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that have no letters or no dominant corpus language."""
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Documents match when they share 80% of their five-word shingles; documents without words never
    match. Rows with a null id are dropped, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and drop documents emptied as a result."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample non-blank documents by the standard mix. Upsampled documents appear once per draw."""
    return standard_mix(docs).apply(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents with a non-null id into 1,024-token sequences.

    Returns the document segments with their token ids and checksums.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields no rows."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    *cleaning_stages, (_, final_stage) = STAGES
    with StagingArea(spark, "corpus") as staging:
        for _, stage in cleaning_stages:
            docs = staging.scratch(stage(spark, docs, sf_dir))
        return staging.result(final_stage(spark, docs, sf_dir))
