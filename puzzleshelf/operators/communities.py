"""Modularity-based community detection for weighted graphs."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from puzzleshelf.operators.graphs import final_labels, relabel, with_node_attribute
from puzzleshelf.operators.reshape import alias_columns, record
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize


def _find_best_merge_targets(
    edges: DataFrame, total_weight: float, seed: int
) -> DataFrame:
    """Return each ``node`` with its proposed merge target as ``label``, or null if it has none.

    The target is the neighbour with the largest positive modularity gain, provided it has the
    higher weighted degree of the two. Ties are broken by a seeded hash to avoid node name bias.
    """
    strengths = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").cast("double").alias("strength")
    )
    gain = col("weight") - col("src_strength") * col("dst_strength") / total_weight

    def rank(endpoint: str) -> Column:
        return record(
            strength=f"{endpoint}_strength",
            lot=xxhash64(lit(seed), endpoint),
            node=endpoint,
        )

    candidate = when(col("src") != col("dst"), record(gain=gain, rank=rank("dst")))
    should_merge = (col("best.gain") > 0) & (rank("src") < col("best.rank"))
    return (
        with_node_attribute(edges, strengths, "strength")
        .groupBy("src", "src_strength")
        .agg(F.max(candidate).alias("best"))
        .select(
            *alias_columns(node="src", label=when(should_merge, col("best.rank.node")))
        )
    )


def _resolve_merges(merge_targets: DataFrame, seed: int) -> DataFrame:
    """Return each node's new ``label``. A node may only merge into one that keeps its own label.

    Proposals whose target has no proposal of its own are accepted first. The rest use randomized
    symmetry breaking: half the nodes are held fixed, so long chains contract in parallel.
    """

    def random_bit(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed)) >= 0

    def filter_by_target(df: DataFrame, how: str) -> DataFrame:
        nodes = df.select(col("node").alias("label"))
        return lookup(
            df, nodes, ["label"], how, spread_by=["node"], sample_from=merge_targets
        )

    proposals = merge_targets.dropna()
    blocked = filter_by_target(proposals, "semi")
    is_selected = random_bit("node") & ~random_bit("label")
    chain_merges = filter_by_target(blocked, "semi").where(is_selected)
    accepted_merges = filter_by_target(proposals, "anti").unionByName(chain_merges)
    return (
        merge_targets.select("node")
        .join(accepted_merges, "node", "left")
        .select("node", coalesce("label", "node").alias("label"))
    )


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a community ``label``. Edges need a ``weight`` and both directions.

    Each pass merges communities into the neighbour with the largest modularity gain and contracts
    the graph, until no merge improves modularity. A constant fraction of proposals is accepted per
    pass, so even a long chain takes O(log n) passes. Unlike label propagation, this does not
    collapse the graph into a hub's community. The input is read several times.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    labels_by_pass = []
    for seed in count():
        merge_targets = materialize(_find_best_merge_targets(edges, total_weight, seed))
        if merge_targets.dropna().isEmpty():
            return final_labels(
                labels_by_pass or [merge_targets.withColumn("label", col("node"))]
            )
        labels_by_pass.append(materialize(_resolve_merges(merge_targets, seed)))
        contracted = relabel(edges, labels_by_pass[-1]).groupBy("src", "dst")
        edges = materialize(contracted.agg(F.sum("weight").alias("weight")))
