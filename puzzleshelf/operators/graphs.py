"""Connected components and PageRank over a table of edges from ``src`` to ``dst``."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from puzzleshelf.operators.reshape import alias_columns, record
from puzzleshelf.operators.sizing import coalesce_by_input_size
from puzzleshelf.operators.skew import find_hot_keys, lookup, salted_join
from puzzleshelf.sources.scratch import materialize

_ITERATIONS_PER_TABLE = 5


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = alias_columns(src=least("src", "dst"), dst=greatest("src", "dst"))
    return edges.where("src <> dst").select(*endpoints).distinct()


def with_node_attribute(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a node attribute onto the edges as ``src_<column>`` and ``dst_<column>``."""
    joined = edges
    for endpoint, opposite in (("src", "dst"), ("dst", "src")):
        attrs = nodes.select(
            col("node").alias(endpoint), col(column).alias(f"{endpoint}_{column}")
        )
        joined = lookup(
            joined, attrs, [endpoint], spread_by=[opposite], sample_from=edges
        )
    return joined


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge endpoint with the ``label`` of that ``node``."""
    labelled = with_node_attribute(edges, labels, "label").drop("src", "dst")
    return labelled.withColumnsRenamed({"src_label": "src", "dst_label": "dst"})


def final_labels(label_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose successive label mappings, joining backwards from the last and smallest one."""
    *earlier, resolved = label_mappings
    for labels in reversed(earlier):
        next_labels = resolved.select(*alias_columns(label="node", onward="label"))
        resolved = lookup(
            labels, next_labels, ["label"], "left", spread_by=["node"]
        ).select("node", coalesce("onward", "label").alias("label"))
    return resolved


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` that has an edge to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration relabels every
    node with the lowest-hash node among itself and its neighbours. The graph shrinks by a constant
    factor each time, so even a long path takes O(log n) iterations, each cheaper than the last.
    """
    remaining = materialize(coalesce_by_input_size(_to_undirected(edges)))
    label_mappings = []
    for seed in count():
        if label_mappings and remaining.isEmpty():
            break
        endpoints = [
            record(rank=xxhash64(lit(seed), name), label=name)
            for name in ("src", "dst")
        ]
        min_labels = (
            remaining.select(
                *alias_columns(
                    node=explode(array("src", "dst")), lowest=least(*endpoints)
                )
            )
            .groupBy("node")
            .agg(F.min("lowest")["label"].alias("label"))
        )
        labels = materialize(coalesce_by_input_size(min_labels))
        label_mappings.append(labels)
        remaining = materialize(
            coalesce_by_input_size(_to_undirected(relabel(remaining, labels)))
        )
    return final_labels(label_mappings)


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each child's root as its ``label``, given a forest of child-to-parent edges.

    Uses pointer jumping, which doubles the distance covered on each iteration.
    """
    labels = edges.select(*alias_columns(node="src", label="dst"))
    while True:
        children = labels.select(col("node").alias("label"))
        if labels.select("label").distinct().join(children, "label").isEmpty():
            return labels
        labels = materialize(final_labels([labels, labels]))


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the ``degree``, ``total_weight`` and weighted PageRank ``score`` of each ``node``.

    Every edge must be listed in both directions with its ``weight``, so there are no dangling nodes
    and the scores sum to 1.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.groupBy("src").agg(
            *alias_columns(degree=F.count("*"), total_weight=F.sum("weight"))
        )
    )
    transitions = materialize(
        lookup(edges, nodes, ["src"], spread_by=["dst"]).select(
            "src", "dst", (col("weight") / col("total_weight")).alias("share")
        )
    )
    hot_keys = find_hot_keys(transitions, ["src"])
    # Scores are kept at a mean of 1 and normalised by the node count at the end.
    scores = nodes.select("src", lit(1.0).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = F.sum(col("score") * col("share"))
        scores = (
            salted_join(transitions, scores, ["src"], hot=hot_keys, spread_by=["dst"])
            .groupBy(col("dst").alias("src"))
            .agg((1 - damping + damping * contributions).alias("score"))
        )
        if iteration % _ITERATIONS_PER_TABLE == 0:
            scores = materialize(scores)
    normalised_score = col("score") / nodes.select(F.count("*")).scalar()
    return nodes.join(scores, "src").select(
        col("src").alias("node"),
        "degree",
        "total_weight",
        normalised_score.alias("score"),
    )
