"""Detect duplicate names and puzzles in the manually maintained catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, trim, when

from puzzleshelf.functions.text import ascii_lower, spelling_key
from puzzleshelf.operators.edit_distance import find_one_edit_pairs
from puzzleshelf.operators.ordering import most_frequent
from puzzleshelf.operators.reshape import (
    collect_children,
    alias_columns,
    union_with_label,
)
from puzzleshelf.operators.skew import lookup
from puzzleshelf.plans.specs import CONSTRAINTS, SETTER, SOLVER
from puzzleshelf.sources.scratch import materialize
from puzzleshelf.sources.tables import BaseTables


def find_spelling_variants(base: BaseTables) -> DataFrame:
    """Find facet values differing only in case, spacing or accent encoding, with the most common."""
    values = {
        SOLVER.name: base.video_host.select(col("host").alias("spelling")),
        SETTER.name: base.puzzle_setter.select(col("setter").alias("spelling")),
        CONSTRAINTS.name: base.puzzle_subtype.select(col("subtype").alias("spelling")),
    }
    spellings = materialize(
        union_with_label(values, "facet")
        .groupBy("facet", "spelling")
        .agg(count("*").alias("n_rows"))
        .withColumn("folded", spelling_key("spelling"))
    )
    groups = spellings.groupBy("facet", "folded").agg(
        *alias_columns(
            n_spellings=count("*"),
            group_rows=F.sum("n_rows"),
            usual_spelling=most_frequent("spelling", "n_rows"),
        )
    )
    variant_groups = groups.where("n_spellings > 1")
    return lookup(
        spellings, variant_groups, ["facet", "folded"], spread_by=["spelling"]
    ).select("facet", "spelling", "n_rows", "group_rows", "usual_spelling")


def find_typo_pairs(puzzle_setters: DataFrame) -> DataFrame:
    """Find all pairs of setter names with an edit distance of 1, the more common name first."""
    name_counts = materialize(
        puzzle_setters.groupBy("setter").agg(count("*").alias("n"))
    )
    a_is_common = expr("a.n > b.n OR (a.n = b.n AND a.setter < b.setter)")
    common = when(a_is_common, col("a")).otherwise(col("b"))
    rare = when(a_is_common, col("b")).otherwise(col("a"))
    return find_one_edit_pairs(name_counts, "setter").select(
        *alias_columns(
            common_name=common["setter"],
            rare_name=rare["setter"],
            common_rows=common["n"],
            rare_rows=rare["n"],
        )
    )


def find_duplicate_puzzles(puzzles: DataFrame, puzzle_setters: DataFrame) -> DataFrame:
    """Find puzzles with the same setters and title, ignoring its case and surrounding spaces."""
    match_keys = ["title", "setters"]
    candidates = materialize(
        puzzles.select(
            "puzzle_id", "video_id", ascii_lower(trim("puzzle_title")).alias("title")
        )
        .where("title <> ''")
        .join(
            collect_children(puzzle_setters, ["puzzle_id"], "setter", "setters"),
            "puzzle_id",
        )
    )
    aggregates = {
        "first_puzzle_id": F.min("puzzle_id"),
        "n_copies": count("*"),
        "n_videos": count_distinct("video_id"),
    }
    duplicates = (
        candidates.groupBy(*match_keys)
        .agg(*alias_columns(**aggregates))
        .where("n_copies > 1")
    )
    return lookup(candidates, duplicates, match_keys, spread_by=["puzzle_id"]).select(
        "puzzle_id", *aggregates
    )
