"""Z-order rows to cluster similar values across several columns."""

from collections import Counter
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame

from puzzleshelf.functions import quoted

_BITS = 32


def sort_by_z_order(
    df: DataFrame, columns: Sequence[str], group_col: str, ties: str
) -> DataFrame:
    """Sort each ``group_col`` group within its partition by a Z-order over the ranks of ``columns``.

    A rank is the midpoint of a value's percentile range in its group, so columns split evenly
    regardless of type or skew. Rank bits are interleaved round-robin; a column listed twice
    contributes twice as many bits, making lookups on it faster. Each group must fit in one task.
    """
    if len(set(columns)) == 1:
        return df.sortWithinPartitions(group_col, *dict.fromkeys([*columns, ties]))
    rank_cols = {name: f"_rank_{i}" for i, name in enumerate(dict.fromkeys(columns))}

    def build_rank_expr(name: str) -> str:
        window = f"OVER (PARTITION BY {quoted(group_col)} ORDER BY {quoted(name)})"
        midpoint = f"(percent_rank() {window} + cume_dist() {window}) / 2"
        return f"CAST({midpoint} * {2**_BITS - 1} AS bigint) AS {rank_cols[name]}"

    bits_used, bit_exprs = Counter(), []
    for bit_index, name in enumerate(islice(cycle(columns), _BITS)):
        bits_used[name] += 1
        # Each set bit also flips all lower bits, so the curve reverses direction instead of jumping.
        bit_exprs.append(
            f"({rank_cols[name]} >> {_BITS - bits_used[name]} & 1) * {2 ** (_BITS - bit_index) - 1}"
        )
    return (
        df.selectExpr("*", *map(build_rank_expr, rank_cols))
        .selectExpr(*map(quoted, df.columns), f"{' ^ '.join(bit_exprs)} AS _z")
        .sortWithinPartitions(group_col, "_z", ties)
        .drop("_z")
    )
