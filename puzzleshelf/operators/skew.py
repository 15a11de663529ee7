"""Detect hot keys and salt skewed joins to avoid straggler tasks.

Adaptive query execution splits a skewed join only when both sides come straight from a shuffle.
Most parent tables here are aggregates already partitioned by the join key, so salting is manual.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from puzzleshelf.functions import ColumnLike
from puzzleshelf.operators.sizing import fits_broadcast, get_shuffle_partitions

HOT_ROWS_SETTING = "spark.puzzleshelf.hotKeyRows"
DEFAULT_HOT_ROWS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_SPLITS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key, indexed by key hash.

    The choice of keys affects only how work is distributed, never the result.
    """

    pieces_by_hash: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    @property
    def total_pieces(self) -> int:
        return sum(self.pieces_by_hash.values())

    def pieces(self, key: Sequence[ColumnLike]) -> Column:
        """Return the number of salt buckets for a row's key, which is 1 unless the key is hot."""
        entries = ", ".join(
            f"{key_hash}L, {n}" for key_hash, n in self.pieces_by_hash.items()
        )
        return coalesce(try_element_at(expr(f"map({entries})"), xxhash64(*key)), lit(1))


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys would fill over a quarter of a shuffle partition.

    There can be at most four such keys per partition, and all of them are found.
    """
    spark = rows.sparkSession
    n_buckets = _SPLITS_PER_PARTITION * get_shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    top_counts = (
        rows.select(xxhash64(*key).alias("hashed"))
        .sample(fraction, seed=0)
        .rollup("hashed")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_rows * fraction)
        .orderBy(desc("n"), asc_nulls_first("hashed"))
        .take(1 + n_buckets)
    )
    if not top_counts:
        return HotKeys({})
    total, *key_counts = top_counts
    bucket_size = total.n / n_buckets
    return HotKeys(
        {
            key_hash: math.ceil(n / bucket_size)
            for key_hash, n in key_counts
            if n > bucket_size
        }
    )


def salted_join(
    rows: DataFrame,
    parent: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join with hot keys salted by ``spread_by``, replicating their parent rows for each salt."""
    if not hot:
        return rows.join(parent, list(on), how)
    # Cast the parent's join key to match, since equal values of different types hash differently.
    parent_key = [
        col(field.name).try_cast(field.dataType) for field in rows.select(*on).schema
    ]
    salted_df = rows.withColumn("_piece", pmod(F.hash(*spread_by), hot.pieces(on)))
    replicated_df = parent.withColumn(
        "_piece", explode(sequence(lit(0), hot.pieces(parent_key) - 1))
    )
    return salted_df.join(replicated_df, [*on, "_piece"], how).drop("_piece")


def lookup(
    rows: DataFrame,
    parent: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    sample_from: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a skew-aware many-to-one join: ``inner``, ``left``, ``semi`` or ``anti``.

    ``parent`` is broadcast if it is within the broadcast threshold. Otherwise both sides are
    shuffled, and hot keys are salted by the ``spread_by`` columns, which should vary within a key.
    Unless ``hot`` is provided, hot keys are detected by sampling ``rows``, or ``sample_from`` if
    given as a cheaper source of the same keys.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join.")
    if fits_broadcast(parent):
        return rows.join(broadcast(parent), list(on), how)
    if hot is None:
        hot = find_hot_keys(rows if sample_from is None else sample_from, on)
    return salted_join(rows, parent, on, how, hot=hot, spread_by=spread_by)
