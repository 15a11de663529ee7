from dataclasses import astuple

import numpy as np
import pytest

from puzzleshelf.llm import queries
from puzzleshelf.llm.byte_network import ByteNetwork
from puzzleshelf.llm.language import (
    fit_language_model,
    identify_languages,
    filter_languages,
)
from tests.helpers import collect_sorted, values_of
from tests.llm.corpora import SYLLABLES, documents, generate_text

TRAINING_ROWS = [
    (i, generate_text(i, 40, lang), lang)
    for i, lang in enumerate(["aa"] * 200 + ["bb", "cc"] * 9)
]
TRAINING_ROWS += [
    (None, None, "xx"),
    (900, "1 2 3", "xx"),
    (901, "no label", None),
    *TRAINING_ROWS[:3],
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, TRAINING_ROWS), rows_per_language=50)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    kernels, *other_params = astuple(ByteNetwork.untrained((1, 3), 4, 3, rng))
    network = ByteNetwork(
        tuple(map(np.float64, kernels)), *map(np.float64, other_params)
    )
    windows = rng.integers(5, size=(6, 9))
    labels = np.arange(6) % 3

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        step = rng.normal(0, 1e-4, param.shape)
        baseline_loss = compute_loss()
        param += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=0.05, abs=2e-8
        )
        param -= step


def test_probabilities_match_reference_convolution():
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained((2, 5), 4, 3, rng)
    windows = rng.integers(257, size=(70, 9))
    for window, actual in zip(np.eye(257)[windows], network.probabilities(windows)):
        max_pooled = [
            np.max(
                [np.tensordot(window[i : i + len(k)], k) for i in range(10 - len(k))],
                axis=0,
            )
            for k in network.kernels
        ]
        features = np.maximum(np.hstack(max_pooled) + network.filter_biases, 0)
        exp_logits = np.exp(features @ network.weights + network.biases)
        assert actual == pytest.approx(exp_logits / exp_logits.sum(), abs=1e-6)


def test_training_uses_every_window_of_long_text(spark, monkeypatch):
    text = generate_text(0, 5000)
    seen_windows = set()
    original_gradients = ByteNetwork.gradients

    def spy_gradients(network, windows, labels):
        seen_windows.update(
            bytes(window[window < 256].tolist()).decode() for window in windows
        )
        return original_gradients(network, windows, labels)

    monkeypatch.setattr(ByteNetwork, "gradients", spy_gradients)
    fit_language_model(
        documents(spark, [(1, text, "aa"), (2, "zwi", "bb")]), steps_per_language=1
    )
    assert {
        text[start : start + 64] for start in range(0, len(text), 64)
    } <= seen_windows


def test_identifies_common_and_rare_languages_in_unseen_texts(spark, model):
    languages = list(SYLLABLES) * 30
    rows = [
        (i, generate_text(-i, 1 + i % 20, lang), "xx")
        for i, lang in enumerate(languages)
    ]
    docs = documents(spark, rows)
    assert model.languages == ("aa", "bb", "cc")
    assert collect_sorted(
        identify_languages(docs, model), "doc_id", "lang_pred"
    ) == list(enumerate(languages))


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    mixed_language_text = (
        f"{generate_text(1, 100_000)} {generate_text(2, 200_000, 'bb')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, mixed_language_text),
        (None, "kalo mira"),
    ]
    docs = documents(spark, [*rows, (5, "баги"), (5, "баги")])
    assert collect_sorted(identify_languages(docs, model)) == [
        (None, "aa", pytest.approx(1, abs=0.1)),
        *((doc_id, "und", 0) for doc_id in (1, 2, 3)),
        (4, "bb", pytest.approx(0.765, abs=0.02)),
        *[(5, "cc", pytest.approx(1, abs=0.1))] * 2,
    ]
    filtered_df = filter_languages(docs, model)
    assert filtered_df.dtypes == docs.dtypes and values_of(filtered_df, "doc_id") == [
        None,
        4,
        5,
        5,
    ]
    high_confidence_df = filter_languages(
        docs, model, languages=["bb", "cc"], min_score=0.85
    )
    assert values_of(high_confidence_df, "doc_id") == [5, 5]


def test_ids_and_row_order_do_not_affect_model(spark, model):
    reordered_rows = [(7, text, lang) for _, text, lang in reversed(TRAINING_ROWS)]
    retrained = fit_language_model(
        documents(spark, reordered_rows).repartition(3), rows_per_language=50
    )
    assert all(
        map(np.array_equal, retrained.network.parameters, model.network.parameters)
    )


def test_duplicates_and_non_alphabetic_rows_do_not_affect_model(spark, model):
    duplicate_rows = [TRAINING_ROWS[200]] * 5000
    numeric_rows = [(i, str(i), "cc") for i in range(5000)]
    docs = documents(spark, TRAINING_ROWS + duplicate_rows + numeric_rows)
    retrained = fit_language_model(docs, rows_per_language=50)
    assert retrained.languages == model.languages
    assert all(
        map(np.array_equal, retrained.network.parameters, model.network.parameters)
    )


def test_handles_empty_training_and_inference_inputs(spark, model):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "kalo")])
    untrained_model = fit_language_model(empty_df)
    assert collect_sorted(identify_languages(docs, untrained_model)) == [(1, "und", 0)]
    assert collect_sorted(filter_languages(docs, untrained_model)) == []
    assert collect_sorted(identify_languages(empty_df, model)) == []


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir).where("held_out")
    docs = queries.read_corpus_table(spark, data_dir)
    pairs = collect_sorted(predictions_df.join(docs, "doc_id"), "lang", "lang_pred")
    assert np.mean([label == predicted for label, predicted in pairs]) >= 0.98
