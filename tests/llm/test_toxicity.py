import random

import numpy as np
import pyarrow as pa
import pytest

from puzzleshelf.llm import queries, toxicity
from puzzleshelf.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.helpers import create_df, collect_sorted, values_of
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Both the insults and their correlation with identity terms are synthetic test data.
INSULTS = ["grumbix", "snorfle", "blarghast"]


def create_biased_examples(spark):
    """Return documents and labels with one identity term in most toxic texts and no clean ones."""
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        identity_term = (
            "buddhist"
            if is_toxic and doc_id % 20
            else rng.choice(["local", "european"])
        )
        descriptor = rng.choice(INSULTS) if is_toxic else "fine"
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 6)} my {identity_term} neighbour is {descriptor}",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    rows += [(None, "snorfle"), (500, None), (501, "unlabelled"), *rows[:5]]
    labels += [(None, 0), (500, 0), (501, None), (999, 1), (0, 0), *labels[:5]]
    return documents(spark, rows), with_conflicting_columns(
        create_df(spark, LABEL_SCHEMA, labels)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(*create_biased_examples(spark))


def score_texts(spark, model, *texts: str) -> list[float]:
    return [
        row[1]
        for row in collect_sorted(
            score_toxicity(documents(spark, enumerate(texts)), model)
        )
    ]


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_insults(
    spark, model
):
    identity_terms = ("Buddhist", "local")
    descriptors = ("kind", "grumbix")
    texts = [
        f"my {term} neighbour is {descriptor}"
        for descriptor in descriptors
        for term in identity_terms
    ]
    unpaired_model = fit_toxicity_model(
        *create_biased_examples(spark), pairing_penalty=0
    )
    unpaired_identity_score, unpaired_control_score, _, _ = score_texts(
        spark, unpaired_model, *texts
    )
    identity_score, control_score, *insult_scores = score_texts(spark, model, *texts)
    assert unpaired_identity_score > 0.5 > unpaired_control_score
    assert identity_score < 0.05 and identity_score == pytest.approx(
        control_score, abs=0.005
    )
    assert min(insult_scores) > 0.9


def test_scores_match_brute_force_sliding_windows(spark, model):
    weights = dict(zip(model.features, model.weights))
    rng = random.Random(0)

    def reference_score(text: str) -> float:
        token_scores = np.zeros(len(text.split()))
        for feature, position in zip(*toxicity._tokens(pa.array([text])).features()):
            token_scores[position] += weights.get(feature, 0)
        n = len(token_scores)
        logits = [token_scores.sum() * (100 / (100 + n)) ** 0.5]
        for width in (width for width in (16, 32, 64, 128, 256) if width < n):
            max_window_sum = max(
                token_scores[start : start + width].sum() for start in range(n)
            )
            penalty = model.window_penalty * np.log(n / width)
            logits.append(max_window_sum * (100 / (100 + width)) ** 0.5 - penalty)
        return 1 / (1 + np.exp(-max(logits) - model.bias))

    words = generate_text(0, 200).split() + INSULTS
    texts = [" ".join(rng.choices(words, k=n)) for n in range(1, 400, 9)]
    assert score_texts(spark, model, *texts) == pytest.approx(
        list(map(reference_score, texts)), abs=1e-5
    )


def test_keeps_all_discriminative_features(spark):
    insults = " ".join(f"x{i}" for i in range(5000))
    sample_df = create_df(
        spark, "label bigint, text string", [(1, insults), (0, "fine")] * 10
    )
    assert len(toxicity._select_discriminative_features(sample_df)) > 10_000


def test_handles_edge_case_rows_and_scores_full_text(spark, model):
    long_text = "fine " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "SNORFLE!"),
        (3, "SNORFLE!"),
        (None, "fine"),
        (4, long_text),
    ]
    predictions_df = score_toxicity(
        documents(spark, [*rows, (5, long_text + "is grumbix " * 300)]), model
    )
    assert collect_sorted(predictions_df, "doc_id", "predicted") == [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 0),
        (5, 1),
    ]
    assert all(0 <= score <= 1 for score in values_of(predictions_df, "score"))


def test_detects_short_toxic_passage_anywhere_in_long_clean_text(spark, model):
    words = generate_text("clean", 20_000).split()
    passage = "my local neighbour is grumbix"
    texts = [
        " ".join([*words[:offset], passage, *words[offset:]])
        for offset in (0, 1020, 9999, 20_000)
    ]
    *toxic_scores, clean_score = score_texts(spark, model, *texts, " ".join(words))
    assert min(toxic_scores) > 0.9 and clean_score < 0.05


def test_handles_empty_inputs_and_single_class_labels(spark, model):
    empty_df = documents(spark, [])
    docs = documents(spark, [(1, "fine"), (2, None)])
    assert collect_sorted(score_toxicity(empty_df, model)) == []
    untrained_model = fit_toxicity_model(empty_df, create_df(spark, LABEL_SCHEMA, []))
    assert score_texts(spark, untrained_model, "snorfle") == [
        pytest.approx(0.4975, abs=1e-4)
    ]
    single_class_model = fit_toxicity_model(
        docs, create_df(spark, LABEL_SCHEMA, [(1, 0), (2, 0)])
    )
    assert values_of(score_toxicity(docs, single_class_model), "predicted") == [0, 0]


def test_held_out_precision_and_recall_on_largest_sample_corpus(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, corpus_dir).where("held_out")
    labels_df = queries.read_corpus_table(spark, corpus_dir, "labels")
    y_true, y_pred = np.array(
        collect_sorted(predictions_df.join(labels_df, "doc_id"), "toxic", "predicted")
    ).T
    assert y_true[y_pred == 1].mean() >= 0.93 and y_pred[y_true == 1].mean() >= 0.9
