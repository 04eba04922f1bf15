"""Identify the language of texts with a byte-level convolutional network.

Each text is lowercased, has its digits and punctuation replaced with spaces, and is split into fixed-size byte
windows. The network classifies every window, and the probabilities are averaged per text, weighted by each window's
letter count. The score of a multilingual text is therefore roughly the fraction written in its dominant language.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import SLICE_BYTES, RaggedArray, slice_texts
from tillbook.llm.byte_network import ByteNetwork
from tillbook.llm.columns import text_or_empty
from tillbook.llm.tasks import prepare_tasks, iter_and_release_memory
from tillbook.operators.columns import unique_column_name

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_LETTER = r"\p{L}"
_MAX_WINDOWS_PER_TEXT = 64
# Lowercase ASCII letters, plus all non-ASCII bytes to cover other scripts.
_IS_LETTER_BYTE = np.isin(
    np.arange(256), [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]
)
_NON_LETTER_TO_SPACE = np.where(
    _IS_LETTER_BYTE | (np.arange(256) == 0), np.arange(256), ord(" ")
).astype(np.uint8)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``sample_windows`` windows of ``window_bytes`` are collected to the driver.

    Increase the sample size, filters and steps for dozens of languages or for closely related ones.
    """

    sample_windows: int = 40_000
    window_bytes: int = 64
    filter_widths: tuple[int, ...] = (1, 2, 3, 4)
    filters_per_width: int = 16
    steps: int = 300


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``languages`` is sorted alphabetically; if it is empty, ``network`` is None."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    window_bytes: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        scores = np.zeros((len(texts), len(self.languages) + 1))
        if self.network is not None:
            for rows in slice_texts(texts):
                scores[rows, 1:] = self._shares(texts[rows])
        scores *= pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )[:, None]
        labels = pa.array([UNDETERMINED, *self.languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, scores.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )

    def _shares(self, texts: pa.Array) -> np.ndarray:
        windows, text_indices = self._windows(
            RaggedArray.from_arrow(pc.utf8_lower(texts))
        )
        totals = np.zeros((len(texts), len(self.languages)))
        batch_size = SLICE_BYTES // self.window_bytes
        for start in range(0, len(windows), batch_size):
            batch = _NON_LETTER_TO_SPACE.take(windows[start : start + batch_size])
            weights = _IS_LETTER_BYTE.take(batch).sum(axis=1, keepdims=True)
            np.add.at(
                totals,
                text_indices[start : start + batch_size],
                self.network.probabilities(batch) * weights,
            )
        return totals / np.maximum(
            totals.sum(axis=1, keepdims=True), np.finfo(float).tiny
        )

    def _windows(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Split the texts into zero-padded byte windows and return them with each window's text index."""
        padding = -texts.lengths % self.window_bytes
        padded = np.insert(texts.values, np.repeat(texts.offsets[1:], padding), 0)
        text_indices = np.repeat(
            np.arange(len(texts)), (texts.lengths + padding) // self.window_bytes
        )
        return padded.reshape(-1, self.window_bytes), text_indices


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of rows that have a label and at least one letter; no other column is read.

    The sample is stratified equally across languages. Windows are sampled by hash from any offset in a text, so the
    model does not depend on row order or partitioning.
    """
    df = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    sample = _sample_windows(df, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    if not len(languages):
        return LanguageModel((), None, config.window_bytes)
    buffer = b"".join(
        window.ljust(config.window_bytes, b"\0")
        for window in sample["window"].to_pylist()
    )
    windows = _NON_LETTER_TO_SPACE.take(np.frombuffer(buffer, np.uint8)).reshape(
        -1, config.window_bytes
    )
    widths = config.filter_widths * config.filters_per_width
    network = ByteNetwork.train(windows, labels, len(languages), widths, config.steps)
    return LanguageModel(tuple(languages), network, config.window_bytes)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` between 0 and 1, computed from the full ``text`` and no other column.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the model has no
    languages. Ties are broken alphabetically. All input rows and columns are preserved, except that existing
    ``lang_pred`` and ``score`` columns are overwritten.
    """
    pred_col = unique_column_name(docs, "guess")
    predictions = docs.withColumn(
        pred_col, _build_prediction_column(docs.sparkSession, model)
    )
    return predictions.withColumns(
        {name: F.col(pred_col)[name] for name in ("lang_pred", "score")}
    ).drop(pred_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, that are predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all the model's languages. The default threshold accepts a text split evenly between
    two languages. A model with no languages cannot classify, so only texts without letters are filtered out.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(_LETTER))
    pred_col = unique_column_name(docs, "guess")
    is_allowed = F.col(pred_col)["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    predictions = docs.withColumn(
        pred_col, _build_prediction_column(docs.sparkSession, model)
    )
    return predictions.filter(
        is_allowed & (F.col(pred_col)["score"] >= min_score)
    ).drop(pred_col)


def _build_prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    prepare_tasks(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter_and_release_memory(map(broadcast_model.value.predict, batches))

    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for a filter and again for the output.
    return predict.asNondeterministic()(text_or_empty())


def _sample_windows(examples: DataFrame, config: TrainingConfig) -> pa.Table:
    lang_counts = examples.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} distinct values, so it is no language label"
        )
    expected_windows = F.lit(config.sample_windows / max(len(lang_counts), 1)) / F.col(
        "count"
    )
    # Use hash-based stochastic rounding, so that a large corpus yields one window each from a subset of its texts.
    num_windows = F.least(
        F.floor(expected_windows + F.xxhash64("text") / 2.0**64 + 0.5),
        F.lit(_MAX_WINDOWS_PER_TEXT),
    )
    sampled = (
        examples.join(
            F.broadcast(examples.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .withColumn("draws", num_windows)
        .filter((F.col("draws") > 0) & F.col("text").rlike(_LETTER))
        .select(
            "lang",
            "draws",
            F.xxhash64("text").alias("seed"),
            F.lower("text").cast("binary").alias("content"),
        )
    )

    def sample_window(sample_index: Column) -> Column:
        sample_hash = F.xxhash64("seed", sample_index)
        start = F.pmod(
            sample_hash,
            F.greatest(F.length("content") - config.window_bytes + 1, F.lit(1)),
        )
        content = F.substring("content", start + 1, config.window_bytes)
        return F.struct(sample_hash.alias("ticket"), content.alias("window"))

    windows = sampled.select(
        "lang", F.inline(F.transform(F.sequence(F.lit(1), "draws"), sample_window))
    )
    # Deduplicate first: identical texts produce identical windows, which would otherwise dominate the sample.
    return (
        windows.distinct()
        .orderBy("ticket", "lang")
        .limit(config.sample_windows)
        .toArrow()
    )
