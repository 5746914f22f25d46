"""Detect license notices using n-gram matching and diagonal voting.

Every word n-gram in a text is hashed and joined to the template n-grams. A match at word ``p`` of
the text and word ``q`` of a template votes for the diagonal ``p - q``. An exact notice puts all its
votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent
one. Nearby diagonals are therefore merged, and their span is verified by word-level edit distance.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    inline,
    lag,
    levenshtein,
    lit,
    min_by,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from freightlens.llm.license_templates import TEMPLATES, LicenseTemplate
from freightlens.llm.expressions import (
    nested_literal,
    text_or_empty,
    with_columns_evaluated_once,
    extract_words,
)

# Matches anything except ASCII punctuation, whitespace, control characters and uppercase letters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_WORDS = 20_000
MAX_TOTAL_WORDS = 1_000_000
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 4,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and license notices as sorted ``spans``.

    A span has ``start`` and ``end`` (zero-based word offsets, end exclusive), the ``template``
    index, its ``label`` and a ``similarity`` (1 - word edits / template length). Diagonals at most
    ``max_drift`` apart are merged. Matching ignores ASCII case and ASCII punctuation.

    Null or empty text has no words and no spans. Duplicate rows produce one result, and rows with a
    null id are dropped. The templates are broadcast, so their size is validated first.
    """
    templates_df = _build_template_table(
        documents, templates, ngram_size, min_similarity
    )
    lowercase_text = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = documents.select(
        "doc_id", extract_words(lowercase_text, WORD_PATTERN).alias("words")
    )
    votes = _vote(tokenized.filter(col("doc_id").isNotNull()), templates_df, ngram_size)
    candidates = _merge_diagonals(votes, max_drift).join(
        broadcast(templates_df), "template", "left"
    )

    # Each edit breaks at most ngram_size n-grams, so candidates with fewer votes cannot match.
    has_enough_votes = col("votes") >= col("grams") - ngram_size * col("max_edits")
    span_words = F.slice(split("following", " "), 1, col("end") - col("start"))
    edit_distance = levenshtein(
        _encode_words_as_chars(span_words), _encode_words_as_chars(col("wording"))
    )
    scored = with_columns_evaluated_once(
        candidates, edits=when(has_enough_votes, edit_distance)
    )
    similarity = 1 - col("edits") / size("wording")
    span = struct("start", "end", "template", "label", similarity.alias("similarity"))
    spans = collect_list(when(col("edits") <= col("max_edits"), span))
    return scored.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), sort_array(spans).alias("spans")
    )


def _build_template_table(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate],
    ngram_size: int,
    min_similarity: float,
) -> DataFrame:
    template_words = [
        re.findall(WORD_PATTERN, template.text.translate(_LOWERCASE_TABLE))
        for template in templates
    ]
    if any(
        not ngram_size <= len(words) <= MAX_TEMPLATE_WORDS for words in template_words
    ):
        raise ValueError(f"A template needs {ngram_size} to {MAX_TEMPLATE_WORDS} words")
    if sum(map(len, template_words)) > MAX_TOTAL_WORDS:
        raise ValueError(f"The templates may have {MAX_TOTAL_WORDS} words in all")
    rows = [
        {
            "template": template_id,
            "label": templates[template_id].label,
            "wording": words,
            "max_edits": math.floor(round((1 - min_similarity) * len(words), 9)),
            "alphabet": "".join(
                chr(0x100 + position) for position in range(len(words) + 1)
            ),
        }
        for template_id, words in enumerate(template_words)
    ]
    schema = "template int, label string, wording array<string>, max_edits int, alphabet string"
    rows_literal = nested_literal(rows, f"array<struct<{schema}>>")
    return documents.sparkSession.range(1, numPartitions=1).select(inline(rows_literal))


def _hash_ngram(words_col: str, start: Column, ngram_size: int) -> Column:
    return xxhash64(*(get(words_col, start + offset) for offset in range(ngram_size)))


def _vote(tokenized: DataFrame, templates_df: DataFrame, ngram_size: int) -> DataFrame:
    """Count votes per document, template and diagonal. Unmatched documents get a null template."""
    offset, position = col("offset"), col("place")
    template_ngrams = (
        templates_df.withColumn("grams", size("wording") - ngram_size + 1)
        .withColumn("offset", explode(sequence(lit(0), col("grams") - 1)))
        .select(
            *("template", "offset", "grams"),
            _hash_ngram("wording", offset, ngram_size).alias("gram"),
            get("wording", offset - 1).alias("word_before"),
            (size("wording") + col("max_edits") + 1).alias("reach"),
        )
    )
    # Only the first match in a consecutive run stores the words needed for verification.
    is_continuation = get("words", position - 1) == col("word_before")
    following_text = array_join(F.slice("words", position + 1, col("reach")), " ")
    return (
        tokenized.select(
            "doc_id", "words", posexplode_outer("words").alias("place", "word")
        )
        .join(
            broadcast(template_ngrams),
            _hash_ngram("words", position, ngram_size) == col("gram"),
            "left",
        )
        .filter(col("template").isNotNull() | (coalesce(position, lit(0)) == 0))
        .select(
            *("doc_id", "template", "grams", "place", size("words").alias("n_words")),
            (position - offset).alias("diagonal"),
            when(is_continuation, None).otherwise(following_text).alias("following"),
        )
        .groupBy("doc_id", "template", "grams", "diagonal")
        .agg(
            size(collect_set("place")).alias("votes"),
            F.min("place").alias("start"),
            (F.max("place") + ngram_size).alias("end"),
            min_by("following", "place").alias("following"),
            F.max("n_words").alias("n_words"),
        )
    )


def _merge_diagonals(votes: DataFrame, max_drift: int) -> DataFrame:
    """Merge each chain of nearby diagonals into one candidate. Full matches are never merged."""
    diagonal_window = Window.partitionBy("doc_id").orderBy("template", "diagonal")
    is_partial = col("votes") < col("grams")
    extends_chain = (
        (col("template") == lag("template").over(diagonal_window))
        & (col("diagonal") - lag("diagonal").over(diagonal_window) <= max_drift)
        & is_partial
        & lag(is_partial).over(diagonal_window)
    )
    return (
        votes.withColumn("opens", ~coalesce(extends_chain, lit(False)))
        .withColumn("chain", count_if("opens").over(diagonal_window))
        .groupBy("doc_id", "template", "grams", "chain")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            min_by("following", "start").alias("following"),
            F.max("n_words").alias("n_words"),
        )
    )


def _encode_words_as_chars(words: Column) -> Column:
    """Encode each word as one character so that string edit distance counts word edits.

    All words absent from the template map to the same character.
    """
    codes = transform(
        words, lambda word: array_position("wording", word).cast("int") + 1
    )
    return array_join(transform(codes, lambda code: substring("alphabet", code, 1)), "")
