"""Diff a target table against source rows to determine inserts, updates and deletes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_remove,
    bit_xor,
    coalesce,
    col,
    equal_null,
    explode,
    isnull,
    size,
    struct,
    when,
)

from puzzleshelf.operators.reshape import collect_sets, explode_entries

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"
DELETED = "deleted"


def compare_by_key(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Full outer join two tables, returning ``old`` and ``new`` rows and ``changed`` column names.

    A missing row is a null struct. Values are compared with null-safe equality.
    """
    value_cols = [name for name in old.columns if name not in key_cols]
    diff_exprs = [
        when(~equal_null(f"old.{name}", f"new.{name}"), name).otherwise("")
        for name in value_cols
    ]
    return (
        old.select(*key_cols, struct(*value_cols).alias("old"))
        .join(
            new.select(*key_cols, struct(*value_cols).alias("new")),
            list(key_cols),
            "full",
        )
        .withColumn("changed", array_remove(array(*diff_exprs), ""))
    )


def upsert(target: DataFrame, source: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``target`` with the ``source`` rows upserted, plus a ``merge_action`` column."""
    action = (
        when(isnull("old"), INSERTED)
        .when(isnull("new"), KEPT)
        .when(size("changed") > 0, UPDATED)
        .otherwise(UNCHANGED)
    )
    return (
        compare_by_key(target, source, key_cols)
        .select(
            *key_cols,
            coalesce("new", "old").alias("merged"),
            action.alias("merge_action"),
        )
        .select(*key_cols, "merged.*", "merge_action")
    )


def replace_children(
    target: DataFrame, source: DataFrame, key_col: str, value_col: str, array_col: str
) -> DataFrame:
    """Replace the child rows of each parent in ``source`` with its ``array_col``, even if empty.

    Returns all old and new child rows, including deleted ones, with a ``merge_action`` column.
    """
    old_values = coalesce("_stored", array())
    new_values = col(array_col)
    children_by_action = {
        KEPT: when(new_values.isNull(), old_values),
        UNCHANGED: array_intersect(old_values, new_values),
        INSERTED: array_except(new_values, old_values),
        DELETED: array_except(old_values, new_values),
    }
    return (
        collect_sets(target, [key_col], value_col, "_stored")
        .join(source, key_col, "full")
        .select(
            key_col,
            explode_entries(children_by_action).alias("merge_action", "children"),
        )
        .select(key_col, explode("children").alias(value_col), "merge_action")
    )


def xor_bitmaps(df: DataFrame, bits_col: str) -> DataFrame:
    """Aggregate ``bits_col`` with XOR, grouping by all other columns, and drop zero results.

    To update such a table incrementally, XOR in both the old and new state of the changed rows.
    """
    group_cols = [name for name in df.columns if name != bits_col]
    return (
        df.groupBy(*group_cols)
        .agg(bit_xor(bits_col).alias(bits_col))
        .where(col(bits_col) != 0)
    )
