"""Tests for ByteNetwork numerics and for language identification accuracy on held-out data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import content, values
from tillbook.llm import queries
from tillbook.llm.byte_network import ByteNetwork
from tillbook.llm.language import (
    TrainingConfig,
    identify_language,
    filter_by_language,
    train_language_model,
)

# Two synthetic languages with identical character frequencies, differing only in character order.
SYLLABLES = {"ka": ["kat", "mir", "sön"], "ta": ["tak", "rim", "nös"]}
FAST_TRAINING_CONFIG = TrainingConfig(sample_windows=2000, steps=80)


def generate_text(language: str, word_count: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(word_count)
        )
        + " "
    )


LABELLED_ROWS = [
    (doc_id, generate_text(language, 40, doc_id), language)
    for doc_id, language in enumerate(["ka", "ta"] * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(
            spark, [*LABELLED_ROWS, (90, None, "xx"), (91, "123", "yy"), (92, "abc")]
        ),
        FAST_TRAINING_CONFIG,
    )


@pytest.fixture(scope="module")
def small_network() -> tuple[ByteNetwork, np.ndarray, np.ndarray]:
    windows = np.random.default_rng(0).integers(1, 6, (16, 12)).astype(np.uint8)
    labels = np.arange(16) % 2
    return ByteNetwork.train(windows, labels, 2, [1, 2, 3, 5], steps=3), windows, labels


def reference_probabilities(
    weights: list[np.ndarray], window: np.ndarray
) -> np.ndarray:
    filters, filter_bias, class_weights, class_bias = weights
    padded = [*window, *[0] * len(filters)]
    conv_outputs = [
        sum(taps[padded[pos + tap]] for tap, taps in enumerate(filters))
        for pos in range(len(window))
    ]
    exp_logits = np.exp(
        np.maximum(np.max(conv_outputs, axis=0) + filter_bias, 0) @ class_weights
        + class_bias
    )
    return exp_logits / exp_logits.sum()


def get_weights(network: ByteNetwork) -> list[np.ndarray]:
    arrays = (
        network.filters,
        network.filter_bias,
        network.class_weights,
        network.class_bias,
    )
    return [array.astype(float) for array in arrays]


def test_batched_inference_matches_reference_convolution(small_network):
    network, windows, _ = small_network
    expected = [
        reference_probabilities(get_weights(network), window) for window in windows
    ]
    assert network.probabilities(windows) == pytest.approx(np.array(expected), abs=1e-5)
    assert network.filters.any(axis=1).sum(axis=0).tolist() == [1, 2, 3, 5]


def test_gradients_match_finite_differences(small_network):
    network, windows, labels = small_network
    targets = 0.98 * np.eye(2)[labels] + 0.01

    def compute_loss(weights: list[np.ndarray]) -> float:
        return (
            -(
                targets
                * np.log(
                    [reference_probabilities(weights, window) for window in windows]
                )
            )
            .sum(axis=1)
            .mean()
        )

    for i, gradient in enumerate(network.gradients(windows, labels)):
        direction = np.random.default_rng(i).normal(size=gradient.shape)
        perturbed_weights = get_weights(network)
        direction *= perturbed_weights[i] != 0
        perturbed_weights[i] += 1e-7 * direction
        finite_difference = (
            compute_loss(perturbed_weights) - compute_loss(get_weights(network))
        ) / 1e-7
        assert finite_difference == pytest.approx(
            (gradient * direction).sum(), abs=1e-4
        )


def test_prediction_uses_full_text_and_scores_dominant_language_fraction(model):
    mixed_text = generate_text("ka", 60_000) + generate_text("ta", 180_000).upper()
    (prediction,) = model.predict(pa.array([mixed_text])).to_pylist()
    assert model.languages == ("ka", "ta")
    assert prediction == {"lang_pred": "ta", "score": pytest.approx(0.75, abs=0.05)}


def test_returns_one_prediction_per_edge_case_row(spark, model):
    rows = [*EDGE_CASE_ROWS, (50, "12 + 3 €"), (51, "漢")]
    result = identify_language(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in model.languages and 0.5 <= row.score <= 1
            if has_letter
            else row.lang_pred == "und"
        )
        assert row.guess == "the caller's"


def test_training_is_independent_of_ids_row_order_and_partitioning(spark):
    reordered_df = documents(
        spark, [(None, text, language) for _, text, language in reversed(LABELLED_ROWS)]
    ).repartition(3)
    baseline_model, reordered_model = (
        train_language_model(docs, FAST_TRAINING_CONFIG)
        for docs in (documents(spark, LABELLED_ROWS), reordered_df)
    )
    assert (baseline_model.network.filters == reordered_model.network.filters).all()


def test_filter_drops_rejected_documents_and_preserves_others(spark, model):
    texts = [
        generate_text("ka", 50),
        generate_text("ta", 50),
        generate_text("ka", 50) + generate_text("ta", 50),
        "404",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    assert content(filter_by_language(docs, model)) == content(
        docs.filter("doc_id < 3")
    )
    assert values(
        filter_by_language(docs, model, min_score=0.8, languages=["ta"]), "doc_id"
    ) == [1]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, [(1, "text"), (2, "404")])
    untrained_model = train_language_model(docs)
    assert (
        values(identify_language(docs, untrained_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert values(filter_by_language(docs, untrained_model), "doc_id") == [1]


def test_empty_input_returns_no_rows(spark, model):
    assert train_language_model(documents(spark, [])).languages == ()
    assert identify_language(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_table(sample_dir, "documents")
    }
    result = queries.predicted_languages(spark, sample_dir).collect()
    held_out = [row for row in result if row.held_out]
    assert len(result) == len(labels)
    assert 0.2 < len(held_out) / len(result) < 0.3
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    # IDs 5 and 7 fall in the held-out split because their checksums have remainder 2.
    rows = [
        (doc_id, generate_text("ka", 30, doc_id), "held" if doc_id in (5, 7) else "ka")
        for doc_id in range(9)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.predicted_languages(spark, str(tmp_path))
    assert values(result_df.filter("held_out"), "doc_id", "lang_pred") == [
        (5, "ka"),
        (7, "ka"),
    ]
