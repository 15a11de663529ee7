"""Set containment join: match each row to the query sets whose items it fully contains.

Joining on a shared item would pair every row containing a frequent item with every set that
includes it. Instead, the sets' sorted items form a prefix tree (trie), which each row traverses one
level per join. A row visits only prefixes it fully contains, and each step looks up at most one
node, so the cost scales with the number of matches rather than rows times sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    when,
    zeroifnull,
)

from puzzleshelf.functions import ColumnLike
from puzzleshelf.functions.json_text import digest
from puzzleshelf.operators.reshape import alias_columns, union_by_name, with_computed
from puzzleshelf.operators.sizing import fits_broadcast
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize

_PIPELINED_LEVELS = 6


def _sorted_set(items: ColumnLike) -> Column:
    return sort_array(array_distinct(items))


def set_id(items: ColumnLike) -> Column:
    """Return an ID for an array that ignores element order and duplicates."""
    return digest(_sorted_set(items))


def _build_prefix_tree(query_sets: DataFrame, items_col: str) -> DataFrame:
    """Return one row per distinct prefix, with the ``item`` linking ``parent`` to ``node``."""
    depth = zeroifnull(col("pos") + 1)
    return (
        query_sets.select(_sorted_set(items_col).alias("items"))
        .distinct()
        .select("items", posexplode_outer("items").alias("pos", "item"))
        .groupBy(
            "item",
            *alias_columns(
                depth=depth,
                parent=digest(F.slice("items", 1, col("pos"))),
                node=digest(F.slice("items", 1, depth)),
            ),
        )
        .agg(
            bool_or(depth == size("items")).alias("ends_set"),
            bool_or(depth < size("items")).alias("leads_on"),
        )
    )


def _traverse_level(
    frontier: DataFrame, tree: DataFrame, passthrough_cols: list[str], key_col: str
) -> DataFrame:
    """Advance each frontier row one level along each remaining item, retaining existing matches."""
    is_carryover = col("choice") == 0
    item_position = col("choice")
    item_positions = sequence(lit(0), zeroifnull(array_size("rest")))
    transitions = (
        frontier.withColumn("choice", explode(item_positions))
        .where(~is_carryover | col("is_wanted"))
        .withColumns({"parent": col("set_id"), "item": get("rest", item_position - 1)})
    )
    return (
        lookup(transitions, tree, ["parent", "item"], "left", spread_by=[key_col])
        .where(is_carryover | isnotnull("node"))
        .select(
            *passthrough_cols,
            *alias_columns(
                set_id=coalesce("node", "set_id"),
                is_wanted=is_carryover | col("ends_set"),
                rest=when(
                    col("leads_on"), F.slice("rest", item_position + 1, size("rest"))
                ),
            ),
        )
    )


def containment_join(
    df: DataFrame, query_sets: DataFrame, items_col: str, key_col: str
) -> DataFrame:
    """Join each row to the ``set_id`` of every distinct query set it contains.

    In both tables, ``items_col`` must hold arrays without nulls. The empty set matches every row.
    If the prefix tree is small enough to broadcast, the traversal needs no shuffle.
    """
    tree = materialize(_build_prefix_tree(query_sets, items_col))
    min_depth, max_depth = tree.agg(F.min("depth"), zeroifnull(F.max("depth"))).first()
    materialize_interval = _PIPELINED_LEVELS
    if not fits_broadcast(tree):
        # Each join first samples its input for hot keys, so materialize it to avoid recomputation.
        df, materialize_interval = materialize(df), 1
    passthrough_cols = [name for name in df.columns if name != items_col]
    root = set_id(array().cast(df.schema[items_col].dataType))
    frontier = with_computed(df, "rest", _sorted_set(items_col)).select(
        *passthrough_cols,
        "rest",
        *alias_columns(set_id=root, is_wanted=lit(min_depth == 0)),
    )
    partial_results = []
    for depth in range(1, max_depth + 1):
        frontier = _traverse_level(frontier, tree, passthrough_cols, key_col)
        if depth < max_depth and depth % materialize_interval == 0:
            # Materialized matches can skip the remaining joins.
            partial_results.append(materialize(frontier))
            frontier = (
                partial_results[-1]
                .where(size("rest") > 0)
                .withColumn("is_wanted", lit(False))
            )
            if frontier.isEmpty():
                break
    return (
        union_by_name([*partial_results, frontier])
        .where("is_wanted")
        .select(*passthrough_cols, "set_id")
    )
