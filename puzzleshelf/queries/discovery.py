"""Graph analysis, similarity search and machine learning queries over setters and constraints."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from puzzleshelf.models import classifiers, name_matching, styles, tagging, video_length
from puzzleshelf.plans import network, reviews, similarity
from puzzleshelf.sources.scratch import new_folder
from puzzleshelf.sources.tables import read_base_tables, read_table

# Models are trained on videos before this date and score the rest.
TRAINING_CUTOFF = date(2025, 1, 1)


def setter_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve setter aliases transitively and count the puzzles per identity."""
    return network.resolve_identities(read_table(spark, data_dir, "puzzle_setter"))


def setter_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank setters by PageRank in the collaboration graph."""
    return network.compute_setter_pagerank(read_table(spark, data_dir, "puzzle_setter"))


def setter_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the setter collaboration graph."""
    return network.detect_setter_communities(
        read_table(spark, data_dir, "puzzle_setter")
    )


def frequent_constraint_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of puzzle constraints."""
    return similarity.find_common_combinations(
        read_table(spark, data_dir, "puzzle_subtype")
    )


def similar_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of puzzles with near-identical constraint sets."""
    return similarity.find_similar_rule_sets(
        read_table(spark, data_dir, "puzzle_subtype")
    )


def similar_setters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each setter's five nearest neighbours by constraint usage."""
    base = read_base_tables(spark, data_dir)
    return similarity.find_nearest_setters(base.puzzle_setter, base.puzzle_subtype)


def cluster_setter_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster setters into eight styles, for use as a coarser facet than setter name."""
    base = read_base_tables(spark, data_dir)
    root = new_folder(spark, "styles")
    return styles.cluster_styles(base.puzzle_setter, base.puzzle_subtype, root)


def resolve_setter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose merges of setter names that refer to the same person."""
    base = read_base_tables(spark, data_dir)
    root = new_folder(spark, "name-model")
    return name_matching.propose_name_merges(
        base.puzzle_setter, base.puzzle_subtype, root
    )


def setter_review_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reviewer consensus for each name pair and flag conflicting verdicts."""
    return reviews.compute_consensus(read_table(spark, data_dir, "setter_reviews"))


def predict_video_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the lengths of new videos and of those without a valid length."""
    base = read_base_tables(spark, data_dir)
    root = new_folder(spark, "length-model")
    return video_length.estimate_video_lengths(base, TRAINING_CUTOFF, root)


def classify_gas_puzzles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new sudokus by similarity to the GAS series."""
    base = read_base_tables(spark, data_dir)
    root = new_folder(spark, "gas-model")
    return classifiers.score_gas_similarity(base, TRAINING_CUTOFF, root)


def suggest_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for new puzzles and for those whose category is excluded from the view."""
    base = read_base_tables(spark, data_dir)
    root = new_folder(spark, "category-model")
    return classifiers.suggest_categories(base, TRAINING_CUTOFF, root)


def suggest_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five constraint tags for each new sudoku."""
    base = read_base_tables(spark, data_dir)
    root = new_folder(spark, "constraint-model")
    return tagging.constraint_suggestions(base, TRAINING_CUTOFF, root)
