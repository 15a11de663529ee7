"""Read incoming files or a stored table as a stream."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from puzzleshelf.sources.scratch import new_folder
from puzzleshelf.sources.tables import SCHEMAS, read_table, table_path

REPLAY_BATCHES = 3


def read_inbox(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, with the schema of the table ``name``."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(folder)


def replay(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] = ("*",),
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay all rows of a stored table in several micro-batches, as in a backfill.

    A table with enough files is read in place; otherwise the selected columns are first rewritten
    to smaller files.
    """
    folder = table_path(data_dir, name)
    df = read_table(spark, data_dir, name).select(*columns)
    if len(df.inputFiles()) < num_batches:
        folder = new_folder(spark, "inbox")
        df.write.option("maxRecordsPerFile", ceil(df.count() / num_batches)).parquet(
            folder
        )
        df = spark.read.schema(df.schema).parquet(folder)
    files_per_batch = max(1, len(df.inputFiles()) // num_batches)
    return read_inbox(spark, folder, name, files_per_batch).select(*columns)
