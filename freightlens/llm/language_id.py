"""Language identification using a convolutional network over byte windows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    greatest,
    length,
    lit,
    rpad,
    sequence,
    shiftrightunsigned,
    substring,
    transform,
    when,
    xxhash64,
)

from freightlens.llm.arrays import (
    TextBuffer,
    lengths_to_offsets,
    ranges,
    split_batches_by_bytes,
)
from freightlens.llm.batch_size import configure_arrow_batch_size
from freightlens.llm.byte_network import (
    WIDEST,
    WINDOW_BYTES,
    ByteNetwork,
    train_network,
)
from freightlens.runtime import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
# Windows overlap so that the widest convolution filter covers every position in the text.
WINDOW_STRIDE = WINDOW_BYTES - WIDEST + 1


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their trained network; empty and ``None`` if there was no training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def guess(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its mean probability over all windows.

        Text that is null or has no letters gets ``und`` with score 0, as does all text if the
        model has no languages. Ties go to the language that sorts first.
        """

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            batches = split_batches_by_bytes([pa.record_batch({"text": texts})])
            return pa.concat_arrays(
                [
                    self._guess(TextBuffer(batch["text"], WINDOW_BYTES))
                    for batch in batches
                ]
            )

        return predict_language(
            when(_has_letter(text), text).otherwise("").cast("binary")
        )

    def _guess(self, texts: TextBuffer) -> pa.Array:
        lengths = np.diff(texts.bounds)
        probs = np.zeros((len(lengths), 1 + len(self.languages)))
        if self.languages and lengths.any():
            window_counts = -(-lengths // WINDOW_STRIDE)
            starts = texts.bounds[:-1].repeat(window_counts) + WINDOW_STRIDE * ranges(
                0, window_counts
            )
            remaining = (texts.bounds[1:].repeat(window_counts) - starts)[:, None]
            windows = sliding_window_view(texts.data, WINDOW_BYTES)[starts]
            windows *= np.arange(WINDOW_BYTES) < remaining
            weighted_probs = self.network.probabilities(windows) * np.minimum(
                remaining, WINDOW_STRIDE
            )
            non_empty = lengths > 0
            totals = np.add.reduceat(
                weighted_probs, lengths_to_offsets(window_counts)[:-1][non_empty]
            )
            probs[non_empty, 1:] = totals / lengths[non_empty, None]
        labels = pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(axis=1))
        scores = pa.array(probs.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def fit_language_model(
    labelled: DataFrame,
    max_documents: int = 8000,
    windows_per_document: int = 12,
    steps: int = 500,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_documents`` rows.

    Rows are sampled by hash, roughly balanced across languages, and each contributes windows spread
    over its whole text. Duplicates count once. Rows with a null language or no letters are ignored.
    """
    labelled = labelled.select("lang", "text").filter(col("lang").isNotNull())
    text_bytes = col("text").cast("binary")
    stride = greatest(
        lit(WINDOW_STRIDE), ceil(length(text_bytes) / windows_per_document).cast("int")
    )
    windows = transform(
        sequence(lit(1), length(text_bytes), stride),
        lambda start: rpad(
            substring(text_bytes, start, WINDOW_BYTES), WINDOW_BYTES, lit(b"\0")
        ),
    )
    eligible = labelled.filter(_has_letter(col("text")))
    eligible = eligible.withColumn(
        "draw", shiftrightunsigned(xxhash64("lang", "text"), 1)
    )

    # A sample cannot contain more languages than rows, so max_documents bounds both broadcasts.
    language_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_documents)
    )
    sampled_keys = (
        eligible.select("lang", "draw")
        .distinct()
        .join(broadcast(language_counts), "lang")
        .orderBy(col("draw").cast("double") * col("count"), "draw")
        .limit(max_documents)
    )
    sample = (
        eligible.join(broadcast(sampled_keys.select("draw")), "draw", "left_semi")
        .select("lang", explode(windows).alias("window"))
        .distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("window", "ascending")])
    )
    if not sample.num_rows:
        return LanguageModel((), None)
    languages = sample["lang"].combine_chunks().dictionary_encode()
    examples = TextBuffer(sample["window"].combine_chunks(), margin=0).data.reshape(
        -1, WINDOW_BYTES
    )
    network = train_network(examples, languages.indices.to_numpy(), steps)
    return LanguageModel(tuple(languages.dictionary.to_pylist()), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates and null ids.

    Predictions use only the text, which is never truncated. See ``LanguageModel.guess``.
    """
    configure_arrow_batch_size(documents.sparkSession)
    predictions = documents.select("doc_id", model.guess(col("text")).alias("guess"))
    return predictions.select("doc_id", "guess.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose top language score exceeds ``min_score``, preserving all columns."""
    configure_arrow_batch_size(documents.sparkSession)
    return documents.filter(model.guess(col("text"))["score"] > min_score)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
