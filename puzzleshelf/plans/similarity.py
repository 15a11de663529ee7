"""Find similar puzzles and setters based on the constraints they use."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    map_from_entries,
    size,
    sort_array,
    struct,
)

from puzzleshelf.operators.itemsets import find_frequent_itemsets
from puzzleshelf.operators.neighbours import find_nearest_neighbours
from puzzleshelf.operators.reshape import collect_sets, alias_columns
from puzzleshelf.operators.set_similarity import find_similar_sets
from puzzleshelf.sources.scratch import materialize

MIN_JACCARD = Fraction(3, 4)
MIN_SET_PUZZLES = 5
MIN_SET_SHARE = Fraction(1, 1000)
MIN_STYLE_USES = 5
N_NEIGHBOURS = 5


def _collect_rule_sets(puzzle_subtypes: DataFrame) -> DataFrame:
    return collect_sets(puzzle_subtypes, ["puzzle_id"], "subtype", "subtypes")


def find_common_combinations(puzzle_subtypes: DataFrame) -> DataFrame:
    """Find all constraint combinations that meet the minimum support thresholds."""
    itemsets = find_frequent_itemsets(
        _collect_rule_sets(puzzle_subtypes), "subtypes", MIN_SET_PUZZLES, MIN_SET_SHARE
    )
    return itemsets.select(
        "subtypes",
        *alias_columns(set_size=size("subtypes"), n_puzzles="n_rows"),
        "is_maximal",
    )


def find_similar_rule_sets(
    puzzle_subtypes: DataFrame, threshold: Fraction = MIN_JACCARD
) -> DataFrame:
    """Find all pairs of rule sets whose Jaccard similarity meets ``threshold``.

    Puzzles with identical rule sets are grouped into one family.
    """
    families = materialize(
        _collect_rule_sets(puzzle_subtypes)
        .groupBy("subtypes")
        .agg(*alias_columns(family=F.min("puzzle_id"), n_puzzles=count("*")))
    )
    return find_similar_sets(families, "family", "subtypes", threshold).select(
        *alias_columns(family_a="a.family", family_b="b.family"),
        "jaccard",
        *alias_columns(n_puzzles_a="a.n_puzzles", n_puzzles_b="b.n_puzzles"),
    )


def build_setter_styles(
    setter_credits: DataFrame, puzzle_subtypes: DataFrame, min_uses: int
) -> DataFrame:
    """Build each setter's ``style``, a map from constraint to puzzle count, and its total ``n_uses``."""
    style = map_from_entries(sort_array(collect_list(struct("subtype", "n"))))
    return (
        setter_credits.join(_collect_rule_sets(puzzle_subtypes), "puzzle_id")
        .select("setter", explode("subtypes").alias("subtype"))
        .groupBy("setter", "subtype")
        .agg(count("*").alias("n"))
        .groupBy("setter")
        .agg(*alias_columns(n_uses=F.sum("n"), style=style))
        .where(col("n_uses") >= min_uses)
    )


def find_nearest_setters(
    setter_credits: DataFrame, puzzle_subtypes: DataFrame
) -> DataFrame:
    """Find nearest neighbours by style among setters with at least ``MIN_STYLE_USES`` constraint uses."""
    styles = build_setter_styles(setter_credits, puzzle_subtypes, MIN_STYLE_USES)
    return find_nearest_neighbours(styles, "setter", "style", N_NEIGHBOURS)
