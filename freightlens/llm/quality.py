"""Quality filtering based on the distance between a text's histograms and a language profile.

Prose has a stable distribution of character classes and of its language's most common words.
Lists, spam, all-caps text and markup deviate from it, as measured by the Jensen-Shannon distance
to a profile. Everything here uses Spark SQL, and evaluating a document requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    arrays_zip,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from freightlens.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    nested_literal,
    text_or_empty,
    with_columns_evaluated_once,
    filter_by_vocabulary,
)
from freightlens.sources.staging import StagingArea

# Lowercase and caseless letters, whitespace, uppercase letters, digits and prose punctuation.
# An implicit final class covers all other characters.
CHARACTER_CLASSES = (
    r"[a-z\p{Ll}\p{Lo}\p{M}]",
    r"\s",
    r"\p{Lu}",
    r"\p{N}",
    r"""[.,;:'"()\-]""",
)
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
MAX_LANGUAGES = 1000
FREQUENT_TEXT_SHARE = 1e-4

# Language -> (common words, their shares followed by the combined share of all other words).
_WordShares = dict[str | None, tuple[list[str], list[float]]]
_REFERENCES_SCHEMA = (
    "array<struct<lang: string, words: array<string>, "
    "word_shares: array<double>, class_shares: array<double>>>"
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's reference histograms. The last ``word_shares`` entry covers all other words."""

    lang: str | None
    words: list[str]
    word_shares: list[float]
    class_shares: list[float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Sampling noise puts a sample of n items at a squared distance of about ``bins / (5.5 n)`` from
    its own distribution. Each squared threshold is raised by ``noise_allowance * bins / n``, so
    that short texts are not rejected because of their small sample size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.3
    noise_allowance: float = 0.2


def fit_language_profiles(
    documents: DataFrame, num_common_words: int = 16
) -> list[LanguageProfile]:
    """Fit a profile for each language in ``lang``, using the full text of every document.

    To keep low-quality texts from biasing a profile, class shares are medians across documents,
    and word shares count a text once if its duplicates exceed ``FREQUENT_TEXT_SHARE`` of the rows.

    Null is treated as a separate language, texts without words are ignored, and ties between words
    are broken by sort order. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    word_shares = _compute_common_word_shares(documents, num_common_words)
    return _build_language_profiles(
        _with_character_counts(documents.select("lang", "text")), word_shares
    )


def evaluate_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics on each row's full ``text`` and flag passing rows as ``kept``.

    ``base_failed`` flags texts with too few words, or with too many words in repeated trigrams.
    Other texts pass if ``class_distance`` and ``word_distance`` are within the thresholds for
    ``reference_lang``. That is the document's ``lang`` if it matches, otherwise the closest
    language, so a missing or incorrect ``lang`` is tolerated. Words are not normalized.

    A null or blank text has zero counts and null distances, and fails. Without profiles, only the
    base rules apply. Rows are evaluated independently, even if their ids are null or duplicated.
    """
    vocabulary = {word for profile in profiles for word in profile.words}
    return _apply_quality_rules(
        _compute_text_metrics(documents, vocabulary), profiles, rules
    )


def fit_and_evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    num_common_words: int = 16,
) -> DataFrame:
    """Like ``evaluate_quality``, but fit profiles on the same documents, computing metrics once."""
    word_shares = _compute_common_word_shares(documents, num_common_words)
    vocabulary = {
        word for common_words, _ in word_shares.values() for word in common_words
    }
    with StagingArea(documents.sparkSession, "quality") as staging:
        metrics = staging.result(_compute_text_metrics(documents, vocabulary))
    return _apply_quality_rules(
        metrics, _build_language_profiles(metrics, word_shares), rules
    )


def _compute_common_word_shares(documents: DataFrame, top_k: int) -> _WordShares:
    counts = (
        _deduplicate_frequent_texts(documents.select("lang", "text"))
        .select("lang", explode_outer(_split_on_whitespace(col("text"))).alias("word"))
        .filter(col("word") != "")
        .groupBy("lang", "word")
        .count()
    )
    totals = counts.groupBy("lang").agg(
        lit(None).alias("word"), F.sum("count").alias("count")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    top_words = (
        counts.withColumn("rank", rank).filter(col("rank") <= top_k).drop("rank")
    )
    sorted_counts = top_words.union(totals).orderBy("lang", desc("count"), "word")

    shares_by_lang = {}
    rows = sorted_counts.limit(MAX_LANGUAGES * (top_k + 1) + 1).collect()
    for lang, (total, *word_rows) in groupby(rows, lambda row: row["lang"]):
        top_counts = [row["count"] for row in word_rows]
        word_shares = [
            count / total["count"]
            for count in (*top_counts, total["count"] - sum(top_counts))
        ]
        shares_by_lang[lang] = [row["word"] for row in word_rows], word_shares
    if len(shares_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} values of lang")
    return shares_by_lang


def _build_language_profiles(
    char_counts: DataFrame, word_shares: _WordShares
) -> list[LanguageProfile]:
    """Combine each language's ``word_shares`` with its median class shares from ``char_counts``."""
    # Rounding up to thousandths limits the exact median to at most 1,001 counters.
    medians = [
        median(ceil(1000.0 * col("classes")[class_index] / col("n_chars")))
        for class_index in range(len(CHARACTER_CLASSES) + 1)
    ]
    non_blank = char_counts.filter(col("n_chars") > col("classes")[1])
    lang_medians = (
        non_blank.groupBy("lang").agg(array(*medians)).orderBy(asc_nulls_last("lang"))
    )
    return [
        LanguageProfile(
            lang, *word_shares[lang], [share / (sum(shares) or 1) for share in shares]
        )
        for lang, shares in lang_medians.collect()
    ]


def _compute_text_metrics(documents: DataFrame, vocabulary: set[str]) -> DataFrame:
    """Compute per-row counts and ``common``, the row's space-padded words in ``vocabulary``."""
    df = documents.select("doc_id", "lang", text_or_empty().alias("text"))
    words = array_remove(_split_on_whitespace(col("text")), "")
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    df = with_columns_evaluated_once(
        _with_character_counts(df), words=words, lines=lines
    )
    df = df.select(
        *("doc_id", "lang", "words", "classes", "n_chars", "n_symbols"),
        size("words").cast("long").alias("n_words"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        _pad_with_spaces(
            array_join(filter_by_vocabulary("words", vocabulary), "  ")
        ).alias("common"),
    )
    return _with_repeated_words(df)


def _apply_quality_rules(
    df: DataFrame, profiles: Sequence[LanguageProfile], rules: QualityRules
) -> DataFrame:
    all_profiles = nested_literal(
        [asdict(profile) for profile in profiles], _REFERENCES_SCHEMA
    )
    lang_profile = F.filter(
        all_profiles, lambda profile: profile["lang"] == col("lang")
    )

    def find_best_fit(candidates: Column) -> Column:
        fits = transform(candidates, lambda profile: _profile_distances(profile, rules))
        return when(col("n_words") > 0, array_min(fits))

    fit = when(col("own.excess") <= 1, col("own")).otherwise(
        find_best_fit(all_profiles)
    )
    df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, own=find_best_fit(lang_profile)), fit=fit
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    return df.select(
        "doc_id",
        "n_words",
        (col("n_chars") - col("classes")[1]).cast("long").alias("word_chars"),
        *("n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & coalesce(col("fit.excess") <= 1, lit(True))).alias("kept"),
        *("fit.reference_lang", "fit.class_distance", "fit.word_distance"),
    )


def jensen_shannon(counts: Column, total: Column, shares: Column) -> Column:
    """Return the Jensen-Shannon divergence of a histogram from a distribution, in bits (0 to 1).

    Its square root is the Jensen-Shannon distance.
    """

    def bin_divergence(count: Column, q: Column) -> Column:
        p = count / total
        return sum(
            when(x > 0, x * log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )

    summed = aggregate(
        zip_with(counts, shares, bin_divergence), lit(0.0), lambda acc, x: acc + x
    )
    return greatest(summed / 2, lit(0.0))


def _split_on_whitespace(text: Column) -> Column:
    """Split into words on a single separator for speed. Whitespace runs yield empty strings."""
    return split(regexp_replace(text, r"[\x09-\x0D]", " "), " ")


def _pad_with_spaces(text: Column) -> Column:
    return concat(lit(" "), text, lit(" "))


def _deduplicate_frequent_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate very frequent texts. There are fewer than ``1 / FREQUENT_TEXT_SHARE`` of them."""
    hash_counts = texts.groupBy(xxhash64("text")).count()
    frequent_hashes = hash_counts.filter(
        col("count") > max(1, FREQUENT_TEXT_SHARE * texts.count())
    ).collect()
    if not frequent_hashes:
        return texts
    is_frequent = expr(
        f"xxhash64(text) IN ({', '.join(f'{key}L' for key, _ in frequent_hashes)})"
    )
    return texts.filter(~is_frequent).union(texts.filter(is_frequent).distinct())


def _with_character_counts(df: DataFrame) -> DataFrame:
    """Add ``n_chars``, ``n_symbols`` and the count of each character class as ``classes``.

    Classes are removed one at a time, most frequent first, so that later passes scan less text.
    Plain spaces are counted separately, which lets one regex match consume many words.
    """
    columns = df.columns
    remainder_cols = [f"rest{n}" for n in range(len(CHARACTER_CLASSES))]
    df = df.withColumn("unspaced", replace("text", lit(" ")))
    for source, target, pattern in zip(
        ["unspaced", *remainder_cols], remainder_cols, CHARACTER_CLASSES
    ):
        df = df.withColumn(target, regexp_replace(source, f"{pattern}+", ""))
    n_spaces = octet_length("text") - octet_length("unspaced")
    first_length, *other_lengths = (length(name) for name in remainder_cols)
    df = with_columns_evaluated_once(
        df,
        left=array(length("text"), first_length + n_spaces, *other_lengths, lit(0)),
        n_symbols=regexp_count(remainder_cols[-1], lit(SYMBOLS)).cast("long"),
    )
    remaining = col("left")
    class_counts = array(
        *(remaining[k] - remaining[k + 1] for k in range(len(remainder_cols) + 1))
    )
    return df.select(
        *columns,
        "n_symbols",
        remaining[0].alias("n_chars"),
        class_counts.alias("classes"),
    )


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Replace ``words`` with ``n_repeat_words``, the number of words covered by repeated n-grams.

    If all n-gram hashes are distinct, there are no repeats. Otherwise, candidates are found cheaply
    by sorting keys that pack the hash into the high bits and the position into the low bits. Only
    those candidates are then sorted by text, which makes the count exact.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [get("words", position + offset) for offset in range(REPEAT_WINDOW)]

    def find_adjacent_duplicates(
        array_col: str, is_match: Callable[[Column, Column], Column]
    ) -> Column:
        def flatten_pairs(pairs: Column) -> Column:
            return concat(pairs["0"], pairs["1"])

        pairs = F.filter(
            _sliding_windows(array_col, 2), lambda pair: is_match(pair["0"], pair["1"])
        )
        return transform(array(pairs), flatten_pairs)[0]

    def pack_sort_key(ngram_hash: Column, position: Column) -> Column:
        return shiftleft(ngram_hash, 32).bitwiseOR(position)

    def resolve_ngram(sort_key: Column) -> Column:
        position = sort_key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("text"), position.alias("place")
        )

    def count_newly_covered(position: Column, index: Column) -> Column:
        return least(position - get("places", index - 1), lit(REPEAT_WINDOW))

    hashes = transform(
        _sliding_windows("words", REPEAT_WINDOW), lambda ngram: xxhash64(ngram)
    )
    df = with_columns_evaluated_once(df, hashes=hashes)
    all_distinct = size(array_distinct("hashes")) == size("hashes")
    sort_keys = when(all_distinct, array()).otherwise(
        sort_array(transform("hashes", pack_sort_key))
    )
    df = with_columns_evaluated_once(df, tags=sort_keys).drop("hashes")
    candidates = find_adjacent_duplicates(
        "tags", lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    candidates = transform(array_distinct(candidates), resolve_ngram)
    df = with_columns_evaluated_once(df, suspects=sort_array(candidates))
    # A position that matches both neighbours is listed twice; its second entry adds no coverage.
    repeats = find_adjacent_duplicates("suspects", lambda a, b: a["text"] == b["text"])
    df = with_columns_evaluated_once(
        df.drop("words", "tags"), places=sort_array(repeats["place"])
    )
    n_covered = aggregate(
        transform("places", count_newly_covered), lit(0), lambda acc, x: acc + x
    )
    return with_columns_evaluated_once(df, n_repeat_words=n_covered.cast("long")).drop(
        "suspects", "places"
    )


def _sliding_windows(array_col: str, width: int) -> Column:
    """Return each window of ``width`` elements as a struct whose fields are numbered from 0."""
    n_windows = greatest(size(array_col) - width + 1, lit(0))
    return arrays_zip(
        *(F.slice(array_col, 1 + offset, n_windows) for offset in range(width))
    )


def _profile_distances(profile: Column, rules: QualityRules) -> Column:
    """Return both distances to a profile and ``excess``, the larger divergence/threshold ratio."""
    common = col("common")
    n_words = col("n_words")
    n_chars = col("n_chars")

    def count_occurrences(word: Column) -> Column:
        removed_bytes = octet_length(common) - octet_length(
            replace(common, _pad_with_spaces(word))
        )
        return (removed_bytes / (octet_length(word) + 2)).cast("int")

    def compute_divergences(counts: Column) -> Column:
        n_other = aggregate(counts, n_words.cast("int"), lambda acc, count: acc - count)
        word_jsd = jensen_shannon(
            array_append(counts, n_other), n_words, profile["word_shares"]
        )
        class_jsd = jensen_shannon(col("classes"), n_chars, profile["class_shares"])
        return struct(class_jsd.alias("classes"), word_jsd.alias("words"))

    def get_threshold(
        max_distance: float, shares_field: str, sample_size: Column
    ) -> Column:
        return (
            max_distance**2
            + rules.noise_allowance * size(profile[shares_field]) / sample_size
        )

    def score_fit(divergences: Column) -> Column:
        threshold_ratio = greatest(
            divergences["classes"]
            / get_threshold(rules.max_class_distance, "class_shares", n_chars),
            divergences["words"]
            / get_threshold(rules.max_word_distance, "word_shares", n_words),
        )
        return struct(
            threshold_ratio.alias("excess"),
            sqrt(divergences["words"]).alias("word_distance"),
            sqrt(divergences["classes"]).alias("class_distance"),
            profile["lang"].alias("reference_lang"),
        )

    counts = transform(profile["words"], count_occurrences)
    # Pass intermediate values through single-element arrays so that each is evaluated once.
    return transform(transform(array(counts), compute_divergences), score_fit)[0]
