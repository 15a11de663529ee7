"""Evaluate model quality on held-out data or against brute-force results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from puzzleshelf.models.name_matching import propose_name_merges
from puzzleshelf.queries import discovery
from puzzleshelf.sources.tables import read_base_tables
from tests.helpers import collect_sorted, run_sql, sql_rows

CUTOFF = f"DATE '{discovery.TRAINING_CUTOFF}'"


def normalized_style_vectors(data_dir: str) -> pd.DataFrame:
    usage_sql = (
        "SELECT DISTINCT * FROM puzzle_setter JOIN puzzle_subtype USING (puzzle_id)"
    )
    usage_pdf = run_sql(data_dir, usage_sql).to_pandas()
    counts = pd.crosstab(usage_pdf["setter"], usage_pdf["subtype"])
    counts = counts[counts.sum(axis=1) >= 5]
    return counts.div(np.linalg.norm(counts, axis=1), axis=0)


def test_video_length_model_beats_median_baseline(spark, data_dir, record_property):
    is_training = f"video_date < {CUTOFF} AND length_seconds BETWEEN 1 AND 86399"
    [(median,)] = sql_rows(
        data_dir, f"SELECT median(length_seconds) FROM video WHERE {is_training}"
    )
    predictions = collect_sorted(discovery.predict_video_length(spark, data_dir))
    assert [row[:2] for row in predictions] == sql_rows(
        data_dir,
        f"SELECT video_id, length_seconds FROM video WHERE ({is_training}) IS NOT TRUE",
    )
    assert all(0 < predicted < math.inf for _, _, predicted in predictions)
    valid_pairs = [
        (actual, predicted)
        for _, actual, predicted in predictions
        if 0 < (actual or 0) < 86400
    ]
    model_error = sum(
        abs(math.log(predicted / actual)) for actual, predicted in valid_pairs
    )
    baseline_error = sum(abs(math.log(median / actual)) for actual, _ in valid_pairs)
    record_property("error_over_baseline", model_error / baseline_error)
    assert model_error <= 0.6 * baseline_error


def test_gas_classifier_meets_auc_threshold(spark, data_dir, record_property):
    scores_df = discovery.classify_gas_puzzles(spark, data_dir)
    assert collect_sorted(scores_df, "puzzle_id", "is_gas") == sql_rows(
        data_dir,
        f"SELECT puzzle_id, gas_date IS NOT NULL FROM sudoku WHERE video_date >= {CUTOFF}",
    )
    scores_pdf = scores_df.toPandas()
    assert scores_pdf["gas_score"].between(0, 1).all()
    n_gas = scores_pdf["is_gas"].sum()
    n_other = (~scores_pdf["is_gas"]).sum()
    auc = (
        scores_pdf["gas_score"].rank()[scores_pdf["is_gas"]].mean() - (n_gas + 1) / 2
    ) / n_other
    record_property("area_under_curve", auc)
    assert auc >= 0.8


def test_category_classifier_meets_balanced_accuracy_threshold(
    spark, data_dir, record_property
):
    categories = ("Sudoku", "Crossword", "Pencil Puzzles")
    predictions = collect_sorted(discovery.suggest_category(spark, data_dir))
    assert [row[:2] for row in predictions] == sql_rows(
        data_dir,
        f"""SELECT puzzle_id, super_category FROM puzzle SEMI JOIN video USING (video_id)
            WHERE puzzle_id NOT IN (SELECT puzzle_id FROM listed WHERE video_date < {CUTOFF})""",
    )
    assert {pred for _, _, pred in predictions} == set(categories)
    recalls = [
        np.mean([pred == label for _, label, pred in predictions if label == category])
        for category in categories
    ]
    record_property("balanced_accuracy", np.mean(recalls))
    assert np.mean(recalls) >= 0.75


def test_constraint_suggestions_beat_popularity_baseline(
    spark, data_dir, record_property
):
    usage_sql = (
        "SELECT puzzle_id, subtype FROM sudoku JOIN constrained USING (puzzle_id)"
    )
    train_rows = sql_rows(data_dir, f"{usage_sql} WHERE video_date < {CUTOFF}")
    train_counts = Counter(subtype for _, subtype in train_rows)
    ground_truth = set(sql_rows(data_dir, f"{usage_sql} WHERE video_date >= {CUTOFF}"))
    test_ids = sql_rows(
        data_dir, f"SELECT puzzle_id FROM sudoku WHERE video_date >= {CUTOFF}"
    )
    suggestions = collect_sorted(discovery.suggest_constraints(spark, data_dir))
    predicted_pairs = {(puzzle_id, subtype) for puzzle_id, _, subtype in suggestions}
    assert [row[:2] for row in suggestions] == [
        (p, rank) for (p,) in test_ids for rank in range(1, 6)
    ]
    assert len(predicted_pairs) == len(suggestions) and {
        subtype for _, subtype in predicted_pairs
    } <= set(train_counts)
    most_common = sorted(
        train_counts, key=lambda subtype: (-train_counts[subtype], subtype)
    )[:5]
    lift = len(predicted_pairs & ground_truth) / sum(
        subtype in most_common for _, subtype in ground_truth
    )
    record_property("hits_over_baseline", lift)
    assert lift >= 1.15


def test_style_clusters_are_compact_and_converged(spark, data_dir, record_property):
    vectors = normalized_style_vectors(data_dir)
    styles_pdf = (
        discovery.cluster_setter_styles(spark, data_dir).toPandas().set_index("setter")
    )
    assert sorted(styles_pdf.index) == sorted(vectors.index)
    labels = styles_pdf["style_no"].loc[vectors.index].to_numpy()
    assert set(labels) == set(range(8))
    centroids = vectors.groupby(labels).mean().to_numpy()
    sq_distances = ((vectors.to_numpy()[:, None, :] - centroids) ** 2).sum(axis=2)
    sq_errors = sq_distances[np.arange(len(labels)), labels]
    inertia_ratio = sq_errors.sum() / ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    converged_fraction = np.mean(sq_errors <= sq_distances.min(axis=1) + 1e-12)
    record_property("spread_left", inertia_ratio)
    record_property("share_settled", converged_fraction)
    assert converged_fraction >= 0.95 and inertia_ratio <= 0.85


def test_similar_setters_approximate_exact_top_five(spark, data_dir, record_property):
    vectors = normalized_style_vectors(data_dir)
    cosines = vectors.to_numpy() @ vectors.to_numpy().T
    np.fill_diagonal(cosines, -1)
    fifth_best_cosine = np.sort(cosines, axis=1)[:, -5]
    result_pdf = (
        discovery.similar_setters(spark, data_dir)
        .toPandas()
        .sort_values(["setter", "place"])
    )
    setter_idx, neighbour_idx = (
        vectors.index.get_indexer(result_pdf[column])
        for column in ("setter", "neighbour")
    )
    assert result_pdf["place"].tolist() == [1, 2, 3, 4, 5] * len(vectors)
    assert not result_pdf.duplicated(["setter", "neighbour"]).any()
    assert np.allclose(result_pdf["similarity"], cosines[setter_idx, neighbour_idx])
    assert (result_pdf.groupby("setter")["similarity"].diff().dropna() <= 0).all()
    approx_recall = np.mean(
        result_pdf["similarity"] >= fifth_best_cosine[setter_idx] - 0.05
    )
    record_property("share_near", approx_recall)
    assert approx_recall >= 0.9


def test_communities_have_high_modularity(spark, data_dir, record_property):
    edges = sql_rows(
        data_dir,
        """SELECT a.setter, b.setter AS partner, count(*)
           FROM puzzle_setter a JOIN puzzle_setter b USING (puzzle_id)
           WHERE a.setter <> b.setter GROUP BY ALL""",
    )
    rows = collect_sorted(discovery.setter_communities(spark, data_dir))
    labels = {setter: community for setter, community, *_ in rows}
    assert len(labels) == len(rows) and set(labels) == {src for src, _, _ in edges}
    sizes = Counter(labels.values())
    assert all(
        labels[community] == community and n == sizes[community]
        for _, community, n, *_ in rows
    )
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = 0
    volumes = Counter()
    for src, dst, weight in edges:
        volumes[labels[src]] += weight
        internal_weight += weight * (labels[src] == labels[dst])
    assert sum(weight * share for *_, weight, share in rows) == pytest.approx(
        internal_weight
    )
    modularity = internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )
    record_property("modularity", modularity)
    assert modularity >= 0.8


def test_name_merges_recover_held_out_aliases(spark, data_dir, root, record_property):
    identity_by_name = dict(
        collect_sorted(
            discovery.setter_identities(spark, data_dir), "setter_name", "identity_name"
        )
    )
    names_by_identity = defaultdict(list)
    for (name,) in sql_rows(
        data_dir, "SELECT DISTINCT setter FROM puzzle_setter WHERE aka <> ''"
    ):
        names_by_identity[identity_by_name[name]].append(name)
    held_out = [
        name for names in sorted(names_by_identity.values())[::3] for name in names
    ]
    base = read_base_tables(spark, data_dir)
    masked_aka = when(~col("setter").isin(held_out), col("aka"))
    credits_df = base.puzzle_setter.withColumn("aka", masked_aka)
    proposals_df = propose_name_merges(credits_df, base.puzzle_subtype, root)
    merge_targets = dict(collect_sorted(proposals_df, "setter", "merge_into"))
    assert not set(merge_targets) & set(merge_targets.values())

    pairs = [(a, b) for a in held_out for b in held_out if a < b]
    true_pairs = {
        (a, b) for a, b in pairs if identity_by_name[a] == identity_by_name[b]
    }
    merged_pairs = {
        (a, b) for a, b in pairs if merge_targets.get(a, a) == merge_targets.get(b, b)
    }
    precision = len(true_pairs & merged_pairs) / len(merged_pairs)
    recall = len(true_pairs & merged_pairs) / len(true_pairs)
    record_property("precision", precision)
    record_property("recall", recall)
    assert precision >= 0.7 and recall >= 0.8
