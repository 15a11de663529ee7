"""Integer sets as bitmap tables: each row holds the ``bits`` of a ``block`` of 64 consecutive values.

Storing one machine word per row keeps sparse sets as small as a list of members, compresses dense
sets 64-fold, and lets unions and intersections use plain aggregates. Each set is distributed across
its blocks, so even a set containing every value does not become a hot key.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_set,
    count,
    every,
    explode,
    expr,
    get,
    isnotnull,
    length,
    max_by,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    zeroifnull,
)

from puzzleshelf.functions import quoted
from puzzleshelf.operators.reshape import alias_columns
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.scratch import materialize

BLOCK_SIZE = 64
_SHIFT = 6

SHARD = "shard"
_ROWS_PER_SHARD = 250_000
_GROUPS_PER_BATCH = 500_000


def block_index(number: str) -> Column:
    return shiftright(col(number).cast("long"), _SHIFT).alias("block")


def bit_mask(number: str) -> Column:
    return expr(f"shiftleft(1L, CAST({quoted(number)} & {BLOCK_SIZE - 1} AS int))")


def pack(
    rows: DataFrame, number: str, by: Sequence[str], n_ranges: int = 1
) -> DataFrame:
    """Build a bitmap of ``number`` per ``by`` group, optionally range-partitioned by group and block."""
    members = rows.select(*by, block_index(number), bit_mask(number).alias("bits"))
    if n_ranges > 1:
        members = members.repartitionByRange(n_ranges, *by, "block")
    return members.groupBy(*by, "block").agg(bit_or("bits").alias("bits"))


def unpack(bitmaps: DataFrame, number: str) -> DataFrame:
    """Explode bitmaps into one row per member, keeping the other columns."""
    return (
        bitmaps.withColumn("_bit", expr(f"explode(sequence(0, {BLOCK_SIZE - 1}))"))
        .where("getbit(bits, _bit) = 1")
        .withColumn(number, shiftleft("block", _SHIFT) + col("_bit"))
        .drop("block", "bits", "_bit")
    )


def _shard(n_shards: int) -> Column:
    return pmod(F.hash("block"), n_shards).alias(SHARD)


def join_members(rows: DataFrame, number: str, bitmaps: DataFrame) -> DataFrame:
    """Join each row to every set containing its ``number``. Bitmaps stay packed in the shuffle.

    ``bitmaps`` should be materialized because it is also counted. Each task outputs one ``SHARD``
    of bounded size, so grouping by that column needs no shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(bitmaps.count() / _ROWS_PER_SHARD), parallelism)
    sharded_rows, sharded_bitmaps = (
        df.select("*", _shard(n_shards)).repartitionById(n_shards, SHARD)
        for df in (rows.select("*", block_index(number)), bitmaps)
    )
    return (
        sharded_rows.join(sharded_bitmaps.hint("merge"), [SHARD, "block"])
        .where(col("bits").bitwiseAND(bit_mask(number)) != 0)
        .drop("block", "bits")
    )


def size() -> Column:
    """Return an aggregate expression for the cardinality of a set."""
    return zeroifnull(F.sum(bit_count("bits")))


def highest() -> Column:
    """Return an aggregate expression for a set's maximum. All blocks must be non-empty."""
    return shiftleft(F.max("block"), _SHIFT) + (
        length(F.bin(max_by("bits", "block"))) - 1
    )


def _intersect_by_batch_and_shard(
    groups: DataFrame, bitmaps: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Intersect the ``_sets`` of each group, for one batch of groups and one shard at a time."""

    def intersect(groups: pa.Table, bitmaps: pa.Table) -> pa.Table:
        bitmaps = bitmaps.sort_by([("_set", "ascending"), ("block", "ascending")])
        ids, blocks, bits = (
            bitmaps[name].to_numpy() for name in ("_set", "block", "bits")
        )
        runs = (
            part.tolist()
            for part in np.unique(ids, return_index=True, return_counts=True)
        )
        spans = {set_id: slice(start, start + n) for set_id, start, n in zip(*runs)}
        group_indices = []
        result_blocks = []
        result_bits = []
        for group_index, set_ids in enumerate(groups["_sets"].to_pylist()):
            if not all(set_id in spans for set_id in set_ids):
                continue
            smallest_span, *other_spans = map(spans.get, set_ids)
            common_blocks = blocks[smallest_span]
            common_bits = bits[smallest_span]
            for span in other_spans:
                positions = np.minimum(
                    span.start + blocks[span].searchsorted(common_blocks), span.stop - 1
                )
                common_bits = common_bits & bits[positions]
                has_overlap = (blocks[positions] == common_blocks) & (common_bits != 0)
                common_blocks = common_blocks[has_overlap]
                common_bits = common_bits[has_overlap]
            if len(common_blocks):
                group_indices.append(group_index)
                result_blocks.append(common_blocks)
                result_bits.append(common_bits)
        lengths = np.array([len(part) for part in result_blocks], np.int64)
        return (
            groups.select(by)
            .take(np.array(group_indices, np.int64).repeat(lengths))
            .append_column(
                "block", pa.array(np.concatenate([blocks[:0], *result_blocks]))
            )
            .append_column("bits", pa.array(np.concatenate([bits[:0], *result_bits])))
        )

    cogroup_keys = ["_batch", SHARD]
    schema = groups.select(*by).schema.toNullable()
    cogrouped = groups.groupBy(*cogroup_keys).cogroup(bitmaps.groupBy(*cogroup_keys))
    return cogrouped.applyInArrow(
        intersect, schema.add("block", "long").add("bits", "long")
    )


def intersect_by_group(
    bitmaps: DataFrame, queries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Intersect the sets referenced by each ``by`` group of ``queries``.

    Sets are keyed by the columns common to both tables. Each group probes the other sets with only
    the blocks of its smallest set, so intersecting a huge set with a small one is cheap. Blocks are
    hash-partitioned into shards, and a group is replicated to each shard holding part of that set.
    """
    key_cols = [column for column in bitmaps.columns if column in queries.columns]
    set_ids = (
        queries.select(*key_cols)
        .distinct()
        .withColumn("_set", monotonically_increasing_id())
    )
    set_ids = materialize(set_ids)
    bitmaps = lookup(bitmaps, set_ids, key_cols, spread_by=["block"])
    bitmaps = materialize(bitmaps.select("_set", "block", "bits").dropna())
    shard = _shard(max(math.ceil(bitmaps.count() / _ROWS_PER_SHARD), 1))
    set_stats = bitmaps.groupBy("_set").agg(
        *alias_columns(_blocks=count("*"), _shards=collect_set(shard))
    )
    set_stats = materialize(set_ids.join(set_stats, "_set"))

    sets_by_size = sort_array(collect_set(struct("_blocks", "_set")))["_set"]
    groups = materialize(
        lookup(queries, set_stats.drop("_shards"), key_cols, "left", spread_by=by)
        .groupBy(*by)
        .agg(*alias_columns(_sets=sets_by_size, _has_all=every(isnotnull("_set"))))
        .where("_has_all")
        .drop("_has_all")
    )
    n_batches = max(math.ceil(groups.count() / _GROUPS_PER_BATCH), 1)
    groups = groups.select("*", *alias_columns(_batch=pmod(F.hash(*by), n_batches)))
    with_smallest_set = groups.withColumn("_set", get("_sets", 0))
    group_shards = lookup(
        with_smallest_set, set_stats.select("_set", "_shards"), ["_set"], spread_by=by
    )
    batch_sets = groups.select(
        *alias_columns(_batch="_batch", _set=explode("_sets"))
    ).distinct()
    return _intersect_by_batch_and_shard(
        group_shards.select(*by, "_sets", "_batch", explode("_shards").alias(SHARD)),
        lookup(bitmaps, materialize(batch_sets), ["_set"], spread_by=["block"]).select(
            "*", shard
        ),
        list(by),
    )
