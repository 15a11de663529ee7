"""Limit the size of a task's in-memory batches, which Spark can neither track nor spill.

Spark's default batches have thousands of rows, or tens of megabytes of documents or token ids.
The JVM and the Python worker each hold several copies of a batch. Batch size never affects results.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from puzzleshelf.llm.arrays import SLICE_BYTES

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
READER_ROWS_CONFIG_KEY = "spark.sql.parquet.columnarReaderBatchSize"
_READER_ROWS = 256


def limit_python_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at about 1 MB for the session. Larger rows are not split."""
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Parquet reader and Arrow batch sizes for jobs run inside the block."""
    previous_conf = {
        key: spark.conf.get(key)
        for key in (BATCH_BYTES_CONFIG_KEY, READER_ROWS_CONFIG_KEY)
    }
    limit_python_batches(spark)
    spark.conf.set(READER_ROWS_CONFIG_KEY, _READER_ROWS)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.set(key, value)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to about ``target_bytes`` to amortize per-batch overhead."""
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= target_bytes:
            combined = pa.concat_batches(buffered)
            buffered = []
            n_bytes = 0
            yield combined
    if buffered:
        yield pa.concat_batches(buffered)


def release_memory() -> None:
    """Return unused memory held by the Arrow and system allocators to the OS."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
