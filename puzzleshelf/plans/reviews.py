"""Aggregate volunteer reviews of whether two setter names refer to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, least, lit, when

from puzzleshelf.operators.graphs import connected_components, with_node_attribute
from puzzleshelf.operators.reshape import alias_columns
from puzzleshelf.sources.scratch import materialize

SAME = "same"
DIFFERENT = "different"
UNSURE = "unsure"


def compute_consensus(reviews: DataFrame) -> DataFrame:
    """Compute the majority ``verdict`` for each unordered pair of names; a tie is ``unsure``.

    ``is_contradicted`` flags a pair for another review when its verdict is ``different`` but its
    names are transitively connected by ``same`` verdicts. Reviews without two distinct names are
    ignored.
    """
    n_same, n_different = (
        count_if(col("verdict") == verdict) for verdict in (SAME, DIFFERENT)
    )
    majority = when(n_same > n_different, SAME).when(n_same < n_different, DIFFERENT)
    pairs = materialize(
        reviews.where("name_a <> name_b")
        .groupBy(
            *alias_columns(
                src=least("name_a", "name_b"), dst=greatest("name_a", "name_b")
            )
        )
        .agg(
            *alias_columns(
                n_same=n_same,
                n_different=n_different,
                verdict=majority.otherwise(UNSURE),
            )
        )
    )
    components = materialize(connected_components(pairs.where(col("verdict") == SAME)))
    contradicted_pairs = (
        with_node_attribute(
            pairs.where(col("verdict") == DIFFERENT), components, "label"
        )
        .where("src_label = dst_label")
        .select("src", "dst", lit(True).alias("is_contradicted"))
    )
    return (
        pairs.join(contradicted_pairs, ["src", "dst"], "left")
        .fillna(False, "is_contradicted")
        .withColumnsRenamed({"src": "name_a", "dst": "name_b"})
    )
