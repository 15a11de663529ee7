"""A Merkle-style digest tree over key hash ranges, used to diff two sets of tables.

A leaf holds the digest of all rows with the same key. An internal node is the XOR of the leaves in
its range, so a tree can be updated incrementally by XORing in the old and new digests of changed
keys. The ranges depend only on the keys, so independently built trees are comparable.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, lit, shiftright, xxhash64

from puzzleshelf.operators.checks import row_hash
from puzzleshelf.operators.merge import xor_bitmaps
from puzzleshelf.operators.reshape import alias_columns, union_by_name

# Each node has 256 children and covers the hash range from its ``start`` to its next sibling's.
_LEVEL_BITS = 8
_LEAF_LEVEL = 64 // _LEVEL_BITS
LEAVES_PER_NODE = 1024
MAX_RANGES = 200


def compute_tree_depth(n_keys: int) -> int:
    """Return the depth at which internal nodes average at most ``LEAVES_PER_NODE`` leaves."""
    return math.ceil(math.log2(max(n_keys / LEAVES_PER_NODE, 2)) / _LEVEL_BITS)


def build_digest_tree(
    tables: Mapping[str, DataFrame],
    table_keys: Mapping[str, str],
    depth: int,
    n_ranges: int = 1,
) -> DataFrame:
    """Return the ``level``, ``start`` and ``digest`` of every node, plus the key of each leaf.

    ``table_keys`` maps each table to its key column. Tables with the same key column share leaves.
    If ``n_ranges`` is greater than 1, the single shuffle of the leaves range-partitions them by
    ``start``.
    """
    key_cols = sorted(set(table_keys.values()))
    row_hashes = union_by_name(
        df.select(table_keys[name], xxhash64(lit(name), row_hash(df)).alias("hash"))
        for name, df in tables.items()
    )
    leaf_keys = [name for name in key_cols if name in row_hashes.columns]
    # Use sums so duplicate rows don't cancel out, and sum the 32-bit halves to avoid overflow.
    hash_sums = F.sum(shiftright("hash", 32)), F.sum(col("hash").bitwiseAND(2**32 - 1))
    hash_prefix = shiftright(xxhash64(*leaf_keys), 32) + 2**31
    row_hashes = row_hashes.withColumn(
        "range", shiftright(hash_prefix * n_ranges, 32).cast("int")
    )
    leaves = (
        (row_hashes.repartitionById(n_ranges, "range") if n_ranges > 1 else row_hashes)
        .groupBy("range", *leaf_keys)
        .agg(
            *alias_columns(
                start=xxhash64(*leaf_keys), digest=xxhash64(*leaf_keys, *hash_sums)
            )
        )
        .drop("range")
    )
    shift = f"64 - {_LEVEL_BITS} * level"
    ancestors = leaves.withColumn(
        "level", expr(f"explode(sequence(1, {depth}))")
    ).selectExpr(
        "level", f"shiftleft(shiftright(start, {shift}), {shift}) AS start", "digest"
    )
    return union_by_name(
        [xor_bitmaps(ancestors, "digest"), leaves.withColumn("level", lit(_LEAF_LEVEL))]
    )


def _build_range_filter(starts: Sequence[int], level: int) -> str:
    max_offset = 2 ** (64 - _LEVEL_BITS * level) - 1
    clauses = (f"start BETWEEN {start}L AND {start + max_offset}L" for start in starts)
    return " OR ".join(clauses) or "false"


def find_differing_keys(
    old: DataFrame, new: DataFrame, depth: int, in_both_col: str | None = None
) -> DataFrame:
    """Return the keys of the leaves that differ between two trees, both at least ``depth`` deep.

    Each level is scanned only under the nodes that differ on the previous level. If more than
    ``MAX_RANGES`` nodes differ, pruning stops and all leaves matching the last filter are compared.
    If given, ``in_both_col`` names an extra column that flags keys present in both trees.
    """
    combined = old.withColumn("is_old", lit(True)).unionByName(
        new.withColumn("is_old", lit(False))
    )
    node_cols, range_filter = old.drop("digest").columns, "true"
    digest_aggs = alias_columns(
        old=expr("bit_xor(if(is_old, digest, 0))"), change=bit_xor("digest")
    )

    def diff_level(level: int) -> DataFrame:
        nodes = combined.where(f"level = {level}").where(range_filter)
        return nodes.groupBy(*node_cols).agg(*digest_aggs).where("change <> 0")

    for level in range(1, depth + 1):
        nodes = diff_level(level).select("start").take(MAX_RANGES + 1)
        if len(nodes) > MAX_RANGES:
            break
        range_filter = _build_range_filter([row.start for row in nodes], level)
    leaves = diff_level(_LEAF_LEVEL)
    if in_both_col:
        leaves = leaves.withColumn(in_both_col, expr("old <> 0 AND old <> change"))
    return leaves.drop("level", "start", "old", "change")
