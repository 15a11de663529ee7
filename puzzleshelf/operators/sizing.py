"""Size-based partitioning and broadcast helpers. None of them triggers a Spark job."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from puzzleshelf.functions import ColumnLike


def _get_sql_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().conf()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return _get_sql_conf(spark).numShufflePartitions()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from the leaves of its optimized plan."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a direct scan of a table's files, with no transformations."""
    return df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the session's broadcast threshold."""
    return (
        estimate_input_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def repartition_small_input(df: DataFrame, *partition_by: ColumnLike) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Parquet splits only at row groups, so a few compressed files would keep few cores busy. An
    input with a full split for every core is returned unchanged. ``partition_by`` should have high
    cardinality; without it, rows are distributed round-robin.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if (
        estimate_input_bytes(df)
        >= cores * _get_sql_conf(spark).filesMaxPartitionBytes()
    ):
        return df
    return df.repartition(cores, *partition_by)


def sort_globally(df: DataFrame, *order_by: ColumnLike) -> DataFrame:
    """Sort into one range per partition, skipping the shuffle if small enough to broadcast."""
    partitioned_df = (
        df.coalesce(1) if fits_broadcast(df) else df.repartitionByRange(*order_by)
    )
    return partitioned_df.sortWithinPartitions(*order_by)


def coalesce_by_input_size(df: DataFrame) -> DataFrame:
    """Coalesce to one partition per core or per megabyte of input, whichever is more.

    Where adaptive query execution does not coalesce partitions, a small result would otherwise be
    written as hundreds of small files, slowing every downstream step.
    """
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, estimate_input_bytes(df) >> 20
    )
    return (
        df.coalesce(n_partitions)
        if n_partitions < get_shuffle_partitions(df.sparkSession)
        else df
    )
