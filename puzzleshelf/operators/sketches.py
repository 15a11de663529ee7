"""Sketches and sampling that need far less memory or compute than exact aggregation."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    inline,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from puzzleshelf.functions import ColumnLike
from puzzleshelf.operators.reshape import alias_columns

# 2**13 registers: a standard error of about 1.2% in at most 8 KiB.
DISTINCT_PRECISION = 13

# The frequent-items sketch's error is at most this factor times rows / tracked items.
_FREQUENCY_ERROR_FACTOR = 3.5


def distinct_sketch(value: ColumnLike) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first, because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), DISTINCT_PRECISION)


def in_sample(key: ColumnLike, one_in: int) -> Column:
    """Return a predicate that samples one in ``one_in`` keys by hash, stable across tables and runs."""
    return xxhash64(key) < -(2**63) + 2**64 // one_in - 1


def find_heavy_hitters(
    df: DataFrame, value_col: str, min_share: float, tolerance: float
) -> DataFrame:
    """Find values in at least ``min_share`` of the rows, with ``approx_rows`` and ``total_rows``.

    Values up to ``tolerance`` below that share may also be reported, and the count error is at most
    ``tolerance / 2`` times the total row count. Each task keeps one fixed-size sketch, and only the
    sketches are shuffled.
    """
    cutoff = min_share - tolerance / 2
    max_items_tracked = ceil(_FREQUENCY_ERROR_FACTOR / (tolerance / 2))
    k = ceil(1 / (min_share - tolerance))
    top_k = call_function(
        "approx_top_k", col(value_col), lit(k), lit(max_items_tracked)
    )
    return (
        df.agg(*alias_columns(leaders=top_k, total_rows=count(value_col)))
        .select(inline("leaders").alias(value_col, "approx_rows"), "total_rows")
        .where(col("approx_rows") >= col("total_rows") * cutoff)
    )
