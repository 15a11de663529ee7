"""Row numbering, top-k and lag/lead without sending a whole table or a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lag,
    lead,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from puzzleshelf.functions import ColumnLike, as_column
from puzzleshelf.operators.sizing import get_shuffle_partitions
from puzzleshelf.operators.skew import HotKeys, find_hot_keys
from puzzleshelf.sources.scratch import materialize

_MERGE_FAN_IN = 128


def with_position(rows: DataFrame, order: Sequence[ColumnLike], name: str) -> DataFrame:
    """Add a global 1-based row number following ``order``.

    Rows are range-partitioned, then sorted and numbered within each partition; only one summary row
    per partition is collected. The partitions are materialized because their bounds are sampled and
    could change on recomputation.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    start = 1
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = start - first_id
        start += n_rows
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    position = col("_id") + get(expr(f"array({offsets_sql})"), "_slice")
    return partitioned.withColumn(name, position).drop("_slice", "_id")


def top_k(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnLike], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    A group's task receives at most ``k`` rows from each upstream task. Spark's window group limit
    ensures this up to a threshold; for larger ``k``, groups are first pruned over progressively
    fewer salt buckets.
    """

    def rank_and_limit(
        candidates: DataFrame, partition_cols: Sequence[ColumnLike]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("place", rank).where(col("place") <= k)

    spark = rows.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = xxhash64(*rows.columns)
        n_buckets = get_shuffle_partitions(spark)
        while n_buckets > 1:
            rows = rank_and_limit(rows, [*group_cols, pmod(salt, n_buckets)])
            n_buckets //= _MERGE_FAN_IN
    return rank_and_limit(rows, group_cols)


def most_frequent(value: ColumnLike, count: ColumnLike) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by lowest value."""
    sort_key = struct(
        (-as_column(count)).alias("rarity"), as_column(value).alias("value")
    )
    return F.min(when(isnotnull(value), sort_key))["value"]


def with_sequence_columns(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add row number, lag and lead columns within each group, in ascending ``order``.

    ``place`` is the 1-based row number. The structs ``previous`` and ``following`` hold the
    ``order`` and ``carry`` columns of the adjacent rows. Non-skewed groups use a plain window. Hot
    groups are range-partitioned, windowed per partition, then corrected at partition boundaries.
    """
    payload = struct(*order, *carry)
    hot = find_hot_keys(rows, group_cols) if hot is None else hot
    if not hot:
        return _with_lag_lead(rows, group_cols, order, payload)
    is_hot = hot.pieces(group_cols) > 1
    partitioned = rows.where(is_hot).repartitionByRange(
        hot.total_pieces, *group_cols, *order
    )
    skewed = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    non_skewed = _with_lag_lead(rows.where(~is_hot), group_cols, order, payload)
    return non_skewed.unionByName(
        _with_lag_lead_sliced(skewed, group_cols, order, payload)
    )


def _with_lag_lead(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], payload: Column
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return rows.withColumns(
        {
            "place": row_number().over(window).cast("bigint"),
            "previous": lag(payload).over(window),
            "following": lead(payload).over(window),
        }
    )


def _with_lag_lead_sliced(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], payload: Column
) -> DataFrame:
    # Wrap the group columns in a struct to make the join below null-safe.
    keyed = rows.withColumn("_group", struct(*group_cols))
    partition_cols = ["_group", "_slice"]
    window = Window.partitionBy("_group").orderBy("_slice")
    # Safe to broadcast at any input size: at most one row per partition plus one per hot group.
    boundaries = (
        keyed.groupBy(*partition_cols)
        .agg(
            F.count("*").alias("size"),
            F.min(payload).alias("first"),
            F.max(payload).alias("last"),
        )
        .select(
            *partition_cols,
            (F.sum("size").over(window) - col("size")).alias("_rows_before"),
            lag("last").over(window).alias("_before"),
            lead("first").over(window).alias("_after"),
        )
    )
    return (
        _with_lag_lead(keyed, partition_cols, order, payload)
        .join(broadcast(boundaries), partition_cols)
        .select(
            *rows.drop("_slice").columns,
            (col("place") + col("_rows_before")).alias("place"),
            coalesce("previous", "_before").alias("previous"),
            coalesce("following", "_after").alias("following"),
        )
    )
