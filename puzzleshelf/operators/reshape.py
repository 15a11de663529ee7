"""Reshape DataFrames between wide, long and array formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    collect_list,
    explode,
    inline,
    lit,
    sort_array,
    struct,
)

from puzzleshelf.functions import ColumnLike, as_column
from puzzleshelf.functions.cells import is_non_empty


def alias_columns(**columns: ColumnLike) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def record(**fields: ColumnLike) -> Column:
    return struct(*alias_columns(**fields))


def explode_entries(entries: Mapping[str, ColumnLike]) -> Column:
    """Explode a mapping into one row per entry, with ``name`` and ``value`` columns."""
    return inline(array(*(record(name=lit(k), value=v) for k, v in entries.items())))


def explode_with_rollup(values: ColumnLike) -> Column:
    """Explode the distinct values plus a null rollup row, so totals are computed in the same pass."""
    return explode(array_union(coalesce(values, array()), array(lit(None))))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name as the first column."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    A filter on a regular column is pushed below the projection and re-evaluates its expression.
    Wrapping the expression in a generator blocks that predicate pushdown.
    """
    return df.withColumn(name, explode(array(expr)))


def unpivot_slots(
    df: DataFrame, id_cols: Sequence[str], **slots: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per non-empty slot, with one output column per group of slot columns.

    Groups are aligned by position, and only the first group determines whether a slot is empty.
    """
    entries = [
        record(**dict(zip(slots, cols))) for cols in zip(*slots.values(), strict=True)
    ]
    return df.select(*id_cols, inline(array(*entries))).where(
        is_non_empty(next(iter(slots)))
    )


def collect_children(
    child_df: DataFrame, key: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per parent, with its child values collected into a sorted array.

    This is the inverse of ``unpivot_slots``, and is meant for children that originally fit in one row.
    """
    return child_df.groupBy(*key).agg(
        sort_array(collect_list(value_col)).alias(output_col)
    )


def collect_sets(
    child_df: DataFrame, key: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect child values like ``collect_children``, but deduplicate each array."""
    return collect_children(child_df, key, value_col, output_col).withColumn(
        output_col, array_distinct(output_col)
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], descending: bool = False
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*key, *order_by)]
    agg_fn = F.max if descending else F.min
    first_rows_df = df.groupBy(*key).agg(
        agg_fn(struct(*order_by, *other_cols)).alias("_first")
    )
    return first_rows_df.select(*key, "_first.*").select(*df.columns)
