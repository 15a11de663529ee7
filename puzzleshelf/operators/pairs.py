"""Count co-occurrences of values within an array column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, sequence, size

_BLOCK = 64


def count_co_occurrences(df: DataFrame, array_col: str) -> DataFrame:
    """Count, as ``n``, the rows whose array of distinct values contains both ``left`` and ``right``.

    Pairs appear in both orders, and a self-pair gives that value's frequency. The output requires
    enumerating all pairs, but identical arrays are expanded only once and counts are partially
    aggregated before the shuffle. Unusually long arrays are split into blocks to spread the work.
    """
    block_starts = sequence(lit(1), size(array_col), lit(_BLOCK))
    return (
        df.where(size(array_col) > 0)
        .select(array_col, explode(block_starts).alias("start"))
        .groupBy(array_col, "start")
        .agg(count("*").alias("copies"))
        .select(
            "copies",
            array_col,
            explode(F.slice(array_col, "start", _BLOCK)).alias("left"),
        )
        .select("copies", "left", explode(array_col).alias("right"))
        .groupBy("left", "right")
        .agg(F.sum("copies").alias("n"))
    )
