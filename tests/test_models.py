"""Tests for models on small, imbalanced catalogues, including data leakage checks."""

import math
import random
from dataclasses import replace
from datetime import date

import pytest

from puzzleshelf.models import classifiers, styles, tagging, video_length
from puzzleshelf.models.name_matching import propose_name_merges
from puzzleshelf.sources.tables import table_path
from puzzleshelf.sources.versions import VersionedFolder
from tests.helpers import (
    base_tables,
    create_df,
    puzzle,
    collect_sorted,
    video,
    work_done,
)

CUTOFF = date(2025, 1, 1)


def catalogue(spark, new_length=60, new_subtypes=(), copies=1):
    titles = dict(
        enumerate(["Arrow Day", "Arrow Night", "Plain", "Plain", "Plain"] * copies, 100)
    )
    subtypes = [
        (puzzle_id, "Cage" if title == "Plain" else "Arrow")
        for puzzle_id, title in titles.items()
    ]
    return base_tables(
        spark,
        video=[
            video("A", length_seconds=600),
            video("B", length_seconds=2400),
            video("N", video_date=CUTOFF, length_seconds=new_length),
            video("Z", length_seconds=0),
        ],
        puzzle=[
            *(
                puzzle(puzzle_id, puzzle_title=title)
                for puzzle_id, title in titles.items()
            ),
            puzzle(8, "N", puzzle_title="ARROW!"),
            puzzle(9, "N", puzzle_title="", gas_date=CUTOFF),
        ],
        puzzle_subtype=[*subtypes, *new_subtypes],
    )


def test_video_length_estimates_have_no_target_leakage(spark, root):
    short_df, long_df = (
        video_length.estimate_video_lengths(catalogue(spark, length), CUTOFF, root)
        for length in (1, 9999)
    )
    estimates = dict(collect_sorted(short_df, "video_id", "predicted_seconds"))
    assert estimates == pytest.approx(
        dict(collect_sorted(long_df, "video_id", "predicted_seconds"))
    )
    assert set(estimates) == {"N", "Z"} and all(
        300 < s < 4800 for s in estimates.values()
    )


def test_saved_model_scores_without_training_data(spark, root):
    base = catalogue(spark)
    expected = collect_sorted(classifiers.score_gas_similarity(base, CUTOFF, root))
    scoring_tables = replace(base, puzzle=base.puzzle.where("video_id = 'N'"))
    assert (
        collect_sorted(
            classifiers.score_gas_similarity(
                scoring_tables, CUTOFF, root, retrain=False
            )
        )
        == expected
    )
    assert len(VersionedFolder(spark, root).versions()) == 1


def test_classifiers_handle_classes_missing_from_training_data(spark, root):
    scores = collect_sorted(
        classifiers.score_gas_similarity(catalogue(spark), CUTOFF, f"{root}/gas")
    )
    assert [row[:2] for row in scores] == [(8, False), (9, True)]
    assert all(0 < score < 0.5 for _, _, score in scores)
    suggestions_df = classifiers.suggest_categories(
        catalogue(spark), CUTOFF, f"{root}/category"
    )
    assert collect_sorted(suggestions_df) == [
        (8, "Sudoku", "Sudoku"),
        (9, "Sudoku", "Sudoku"),
    ]


# The token "arrow" raises the score of Arrow from 2/5 to 4/7 with two training occurrences and to
# 8/11 with six. Only the latter exceeds the base rate of Cage, 3/5.
@pytest.mark.parametrize(
    "copies, first, second", [(1, "Cage", "Arrow"), (3, "Arrow", "Cage")]
)
def test_tag_suggestions_use_only_training_labels(spark, root, copies, first, second):
    base = catalogue(spark, new_subtypes=[(8, "Unseen"), (9, "Arrow")], copies=copies)
    assert collect_sorted(tagging.constraint_suggestions(base, CUTOFF, root)) == [
        (8, 1, first),
        (8, 2, second),
        (9, 1, "Cage"),
        (9, 2, "Arrow"),
    ]


def get_verified_suggestions(
    spark, puzzle_features: dict, base_rates: dict, weights: dict
) -> list[tuple]:
    """Return suggestions for the given model parameters, verified against brute-force scoring."""
    links = [
        (feature, [(tag, base_rates[tag], w) for tag, w in tag_weights.items()])
        for feature, tag_weights in weights.items()
    ]
    link_schema = "struct<subtype: string, base_rate: double, strength: double>"
    suggestions_df = tagging._rank_suggestions(
        create_df(
            spark, "puzzle_id bigint, cues array<string>", puzzle_features.items()
        ),
        create_df(spark, "subtype string, base_rate double", base_rates.items()),
        create_df(spark, f"cue string, links array<{link_schema}>", links),
    )

    def get_top_subtypes(features: list[str]) -> list[str]:
        def absence_probability(subtype: str) -> float:
            miss_probs = (
                1 - weights.get(feature, {}).get(subtype, 0) for feature in features
            )
            return round((1 - base_rates[subtype]) * math.prod(miss_probs), 12)

        return sorted(sorted(base_rates), key=absence_probability)[:5]

    suggestions = collect_sorted(suggestions_df)
    assert suggestions == [
        (puzzle_id, *entry)
        for puzzle_id, features in puzzle_features.items()
        for entry in enumerate(get_top_subtypes(features), 1)
    ]
    return suggestions


def test_dense_low_weights_are_not_shuffled_per_puzzle(spark):
    base_rates = {f"Tag {n}": 0.3 / n for n in range(1, 1001)}
    weights = {
        "the": {tag: 1e-6 * n for n, tag in enumerate(base_rates, 1)},
        "kite": {"Tag 900": 0.5},
    }
    puzzle_features = {n: ["the", "kite"][: 1 + n % 2] for n in range(300)}
    with work_done(spark) as metrics:
        get_verified_suggestions(spark, puzzle_features, base_rates, weights)
    assert metrics.shuffled_rows < len(puzzle_features) * len(base_rates) / 10


def test_tag_can_rank_first_on_combined_weak_features(spark, as_if_large):
    rng = random.Random(0)
    base_rates = {f"Tag {n}": 0.01 for n in range(400)}
    weights = {
        f"cue {i}": {
            f"Tag {n}": rng.uniform(0.1, 0.2) for n in range(20 * i, 20 * i + 20)
        }
        | {"Tag 399": 0.09}
        for i in range(6)
    }
    puzzle_features = {
        1: list(weights),
        2: [],
        3: ["unknown"],
        4: ["cue 0", "cue 0", "cue 1"],
    }
    assert (1, 1, "Tag 399") in get_verified_suggestions(
        spark, puzzle_features, base_rates, weights
    )


def test_clustering_with_fewer_distinct_vectors_than_clusters(spark, root):
    usages = (
        [("Ann", "Arrow")] * 5
        + [("Bob", "Arrow")] * 9
        + [("Cy", "")] * 5
        + [("Di", "Cage")] * 4
    )
    credits_df = create_df(
        spark, "puzzle_setter", [(i, name, None) for i, (name, _) in enumerate(usages)]
    )
    subtypes_df = create_df(
        spark, "puzzle_subtype", [(i, subtype) for i, (_, subtype) in enumerate(usages)]
    )
    labels = dict(
        collect_sorted(
            styles.cluster_styles(credits_df, subtypes_df, root), "setter", "style_no"
        )
    )
    assert (
        set(labels) == {"Ann", "Bob", "Cy"}
        and labels["Ann"] == labels["Bob"] != labels["Cy"]
    )
    centroids_df = spark.read.parquet(
        table_path(VersionedFolder(spark, root).current(), "centres")
    )
    assert collect_sorted(centroids_df, "subtype", "n_setters", "weight") == [
        ("", 1, 1.0),
        ("Arrow", 2, 1.0),
    ]


def test_merges_spelling_variants_but_not_duo_members(spark, root):
    names = [("Ann Alder", "duo")] * 3 + [("Bob Birch", "duo")] * 2
    names += [
        ("ann  alder", ""),
        ("annalder_sets", None),
        ("Al Oak", "oak"),
        ("Ava Yew", "yew"),
    ]
    rows = [(i, *name) for i, name in enumerate(names)] + [(0, "Bob Birch", "duo")]
    subtypes_df = create_df(spark, "puzzle_subtype", [(i, "Arrow") for i in range(7)])
    proposals_df = propose_name_merges(
        create_df(spark, "puzzle_setter", rows), subtypes_df, root
    )
    assert collect_sorted(proposals_df, "setter", "merge_into") == [
        ("ann  alder", "Ann Alder"),
        ("annalder_sets", "Ann Alder"),
    ]


def test_merges_names_with_two_typos_including_first_letter(spark, root):
    names = ["Marigold Thistlewood"] * 3 + [
        "Narigold Thistlewod",
        "Mona Lark",
        "Nash Reed",
    ]
    credits_df = create_df(
        spark, "puzzle_setter", [*enumerate(names), (0, "Kit"), (3, "Kit")]
    )
    subtypes_df = create_df(spark, "puzzle_subtype", [(i, "Arrow") for i in range(6)])
    proposals_df = propose_name_merges(credits_df, subtypes_df, root)
    assert collect_sorted(proposals_df, "setter", "merge_into") == [
        (names[3], names[0])
    ]
