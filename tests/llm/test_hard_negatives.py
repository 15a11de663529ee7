import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from puzzleshelf.llm import length_buckets
from puzzleshelf.llm.hard_negatives import MiningRule, mine_hard_negatives
from puzzleshelf.llm.length_buckets import (
    ScoreBands,
    Bucket,
    FocusCoordinates,
    Vectors,
    top_k_per_band,
)
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import with_conflicting_columns


def create_embeddings_df(spark, rows):
    df = create_df(spark, "vec_id bigint, embedding array<double>, kind int", rows)
    return with_conflicting_columns(df).withColumns({"vector": lit(1), "pool": lit(2)})


def collect_hard_negatives(spark, rows, every: int, **options) -> list[tuple]:
    embeddings_df = create_embeddings_df(spark, rows)
    is_anchor = col("vec_id") % every == 0
    return collect_sorted(
        mine_hard_negatives(embeddings_df, is_anchor, label_column="kind", **options)
    )


def brute_force_hard_negatives(rows, every: int) -> list[tuple]:
    quantised = [
        (i, [math.floor(256 * x) for x in vector], label) for i, vector, label in rows
    ]
    triplets = []
    for anchor_id, anchor_vector, anchor_label in (
        row for row in quantised if row[0] % every == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, v)), i, label)
            for i, v, label in quantised
        ]
        scored = sorted(
            (row for row in scored if abs(row[0]) < 2**63), key=lambda r: (-r[0], r[1])
        )
        positives = [
            (score, i)
            for score, i, label in scored
            if label == anchor_label and i != anchor_id
        ]
        for pos_score, pos_id in positives[:5]:
            negatives = [
                r
                for r in scored
                if r[2] != anchor_label
                and 30 * pos_score <= 100 * r[0] <= 90 * pos_score
            ]
            triplets += [
                (anchor_id, pos_id, rank, r[1], pos_score, r[0])
                for rank, r in enumerate(negatives[:10], 1)
            ]
    return sorted(triplets)


def generate_vectors(kind: str, n: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return {
        "even": rng.normal(size=(n, 16)),
        "flat": rng.normal(size=(n, 2)),
        "uneven": rng.normal(size=(n, 4)) * rng.lognormal(0, 2, (n, 1)),
        "sparse": rng.normal(size=(n, 12)) * (rng.random((n, 12)) < 0.12),
        "tied": rng.integers(-1, 2, (n, 3)) / 256,
    }[kind]


@pytest.mark.parametrize("kind", ["even", "flat", "uneven", "sparse", "tied"])
@pytest.mark.parametrize("wide_share", [0, 1 / 16, 1])
def test_pruned_top_k_matches_brute_force(monkeypatch, kind, wide_share):
    monkeypatch.setattr(length_buckets, "_WIDE_SHARE", wide_share)
    ids = np.arange(3000)
    vectors = Vectors.of(ids, ids % 7, np.floor(256 * generate_vectors(kind, len(ids))))
    anchors = vectors.take(slice(300))
    scores = (anchors.values @ vectors.values.T).astype(np.int64)
    bounds = np.sort(scores, axis=1)[:, [0, -1, 200, 900, 2000, 2900]].reshape(-1, 2)
    bands = ScoreBands(np.repeat(ids[:300], 3), *bounds.T)
    expected = []
    for band, (anchor, low, high) in enumerate(zip(*bands)):
        anchor_scores = scores[anchor]
        matches = np.flatnonzero(
            (anchor_scores >= low)
            & (anchor_scores <= high)
            & (vectors.tags != anchors.tags[anchor])
        )
        expected += [
            [band, i, anchor_scores[i]]
            for i in matches[np.argsort(-anchor_scores[matches], kind="stable")[:4]]
        ]
    assert top_k_per_band(vectors, anchors, bands, 4).T.tolist() == expected


def test_high_score_threshold_prunes_most_candidates():
    values = generate_vectors("even", 2000)[:, :4]
    values = np.floor(1000 * values / np.linalg.norm(values, axis=1)[:, None])
    vectors = Vectors.of(np.arange(2000), np.arange(2000), values)
    bucket = Bucket(vectors.take(np.argsort(-vectors.lengths)))
    anchors = vectors.take(slice(100))
    focus = FocusCoordinates.of(anchors)
    starts, ends = bucket.feasible_ranges(anchors.lengths, focus, np.full(100, 980_000))
    n_candidates = bucket._mask(focus.coordinates, starts, ends).sum()
    assert (
        n_candidates < (ends - starts).min(axis=1).sum() / 4 and n_candidates < 100 * 20
    )


@pytest.mark.parametrize("kind", ["even", "uneven", "tied"])
def test_tiled_mining_matches_brute_force(spark, as_if_large, kind):
    vectors = generate_vectors(kind, 600).tolist()
    # Skewed input: a third of the rows share one vector, and half share one label.
    rows = [(i - 50, vectors[i if i % 3 else 0], max(i % 8 - 3, 0)) for i in range(600)]
    expected = brute_force_hard_negatives(rows, every=5)
    assert (
        collect_hard_negatives(spark, rows, every=5, tile_rows=50) == expected
        and len(expected) > 1000
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (i, vector, i % 3)
        for i, vector in enumerate(generate_vectors("uneven", 40).tolist())
    ]
    rows += [
        (40, [], 0),
        (41, [0.0] * 4, 1),
        (42, [1.0], 0),
        (43, [0.5] * 3000, 1),
        (44, [1.0], 9),
    ]
    rows += [(46, [1e7 + 0.01, 3.0], 0), (47, [1e7 + 0.11], 0)]
    rows += [(49, [7e6 + 0.02], 1), (50, [1e13], 1)]
    invalid_rows = [
        (None, [1.0], 0),
        (60, None, 0),
        (62, [1.0], None),
        (64, [1.0, None], 0),
    ]
    invalid_rows += [(66, [math.nan], 1), (68, [-math.inf], 1), (70, [1e30], 1)]
    duplicate_rows = [rows[0], rows[1], (2, [9.0], 7)]
    assert collect_hard_negatives(
        spark, rows + invalid_rows + duplicate_rows, every=2
    ) == brute_force_hard_negatives(rows, every=2)


def test_returns_no_triplets_without_rows_anchors_or_negatives(spark):
    for rows in ([], [(1, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)]):
        assert collect_hard_negatives(spark, rows, every=2) == []


def test_mining_rule_rejects_min_percent_above_max():
    with pytest.raises(ValueError, match="in order"):
        MiningRule(min_percent=95)
