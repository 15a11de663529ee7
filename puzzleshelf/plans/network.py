"""Graph analysis of setters: the alias graph of names and the collaboration graph of people."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, size, when

from puzzleshelf.functions.cells import is_non_empty
from puzzleshelf.operators.communities import detect_communities
from puzzleshelf.operators.graphs import (
    connected_components,
    pagerank,
    with_node_attribute,
)
from puzzleshelf.operators.ordering import most_frequent
from puzzleshelf.operators.pairs import count_co_occurrences
from puzzleshelf.operators.reshape import collect_sets, alias_columns
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize

PAGERANK_ITERATIONS = 20


def build_alias_edges(credits: DataFrame) -> DataFrame:
    """Build a setter-to-alias edge for every credit that has an alias."""
    return credits.where(is_non_empty("aka")).select(
        *alias_columns(src="setter", dst="aka")
    )


def build_collaboration_edges(credits: DataFrame) -> DataFrame:
    """Build bidirectional edges between setters, with their shared puzzle count as ``weight``."""
    teams = collect_sets(credits, ["puzzle_id"], "setter", "team").where(
        size("team") > 1
    )
    return (
        count_co_occurrences(teams, "team")
        .where("left <> right")
        .toDF("src", "dst", "weight")
    )


def resolve_identities(credits: DataFrame) -> DataFrame:
    """Resolve each name to an identity (its alias graph component), with name and puzzle counts."""
    edges = build_alias_edges(credits)
    nodes = (
        credits.select(col("setter").alias("node"))
        .union(edges.select("dst"))
        .distinct()
    )
    members = materialize(
        nodes.join(connected_components(edges), "node", "left").select(
            *alias_columns(setter="node", label=coalesce("label", "node"))
        )
    )
    identities = members.groupBy("label").agg(
        *alias_columns(identity_name=F.min("setter"), n_names=count("*"))
    )
    puzzle_counts = (
        lookup(credits, members, ["setter"], spread_by=["puzzle_id"])
        .groupBy("label")
        .agg(count_distinct("puzzle_id").alias("n_puzzles"))
    )
    return lookup(
        members,
        identities.join(puzzle_counts, "label"),
        ["label"],
        spread_by=["setter"],
    ).select(
        col("setter").alias("setter_name"), "identity_name", "n_names", "n_puzzles"
    )


def compute_setter_pagerank(credits: DataFrame) -> DataFrame:
    """Compute the weighted PageRank of every setter with at least one collaborator."""
    ranked = pagerank(build_collaboration_edges(credits), PAGERANK_ITERATIONS)
    return ranked.toDF("setter", "n_partners", "total_weight", "score")


def detect_setter_communities(credits: DataFrame) -> DataFrame:
    """Assign each collaborating setter a community, named after its top member by weighted degree.

    ``inside_share`` is the fraction of a setter's edge weight that is within their own community.
    """
    edges = materialize(build_collaboration_edges(credits))
    internal_weight = when(
        col("src_label") == col("dst_label"), col("weight")
    ).otherwise(0)
    members = materialize(
        with_node_attribute(edges, materialize(detect_communities(edges)), "label")
        .groupBy(*alias_columns(setter="src", label="src_label"))
        .agg(
            *alias_columns(
                total_weight=F.sum("weight"),
                inside_share=F.sum(internal_weight) / F.sum("weight"),
            )
        )
    )
    communities = members.groupBy("label").agg(
        *alias_columns(
            community=most_frequent("setter", "total_weight"), n_members=count("*")
        )
    )
    return lookup(members, communities, ["label"], spread_by=["setter"]).select(
        "setter", "community", "n_members", "total_weight", "inside_share"
    )
