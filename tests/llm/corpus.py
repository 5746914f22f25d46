"""Helpers for building small test corpora. All texts and languages are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "ka lo mi ter un sha brin et ow dal fi ruk".split(),
    "south": "zé ção pu ña qui va ro yè gu xo bé ju".split(),
    "east": "да ко ми ру не лы по ша ти во зу же".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "7",
    "?!",
    "\x00",
    "é",
    "🎉 🎉",
    "a" * 3_000,
    "ab " * 2_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "size spans row score words component_id shard epoch place label group kept draw".split()

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    """Generate random sentences in ``lang``. About a third of the words are single syllables."""
    words = []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice((1, 3, 4))))
        starts_sentence = not words or "." in words[-1]
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choice([" "] * 20 + [". ", ".\n"])
        )
    return "".join(words).rstrip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def make_document_table(rows: Iterable[str | Mapping | None]) -> pa.Table:
    """Build an Arrow table from texts or row dicts. ``doc_id`` defaults to the 0-based index."""
    records = [row if isinstance(row, Mapping) else {"text": row} for row in rows]
    return pa.Table.from_pylist(
        [{"doc_id": n, **row} for n, row in enumerate(records)], SCHEMA
    )


def documents(
    spark: SparkSession, rows: Iterable[str | Mapping | None], parts: int = 3
) -> DataFrame:
    """Build a document DataFrame in ``parts`` partitions, adding columns to test name conflicts."""
    df = spark.createDataFrame(make_document_table(rows)).repartition(parts)
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_doc_id(result: DataFrame) -> dict:
    return {row.doc_id: row for row in result.collect()}
