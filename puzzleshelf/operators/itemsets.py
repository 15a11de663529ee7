"""Mine frequent itemsets of any size with FP-Growth."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, explode, lit, sort_array, transform

from puzzleshelf.operators.sizing import get_shuffle_partitions
from puzzleshelf.sources.scratch import materialize


def find_frequent_itemsets(
    df: DataFrame, items_col: str, min_rows: int, min_support: Fraction
) -> DataFrame:
    """Return the itemsets found in at least ``min_rows`` rows and ``min_support`` of all rows.

    Each itemset is a sorted array. ``n_rows`` is its support count, and ``is_maximal`` flags
    itemsets that have no frequent proper superset.
    """
    baskets = materialize(df.select(items_col))
    n_baskets = baskets.count()
    min_count = max(min_rows, ceil(n_baskets * min_support))
    # Subtract 0.5 so floating-point error cannot shift the count threshold.
    support = min(1.0, (min_count - 0.5) / max(n_baskets, 1))
    fp_growth = FPGrowth(
        itemsCol=items_col,
        minSupport=support,
        numPartitions=get_shuffle_partitions(df.sparkSession),
    )
    itemsets = materialize(
        fp_growth.fit(baskets)
        .freqItemsets.where(col("freq") >= min_count)
        .select(sort_array("items").alias(items_col), col("freq").alias("n_rows"))
    )
    # Every subset of a frequent itemset is frequent, so checking immediate supersets is enough.
    subsets = transform(items_col, lambda item: array_remove(items_col, item))
    non_maximal = itemsets.select(
        explode(subsets).alias(items_col), lit(False).alias("is_maximal")
    )
    return itemsets.join(non_maximal.distinct(), items_col, "left").fillna(
        {"is_maximal": True}
    )
