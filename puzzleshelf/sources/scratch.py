"""Scratch storage in the cluster's shared checkpoint folder."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from puzzleshelf.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Writer options for text-heavy tables.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_scoped_scratch_folder: ContextVar[str | None] = ContextVar("block_steps", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    Only local sessions may leave it unset. They fall back to a per-session folder in the warehouse.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _create_session_folder(spark, spark.conf.get("spark.sql.warehouse.dir"))


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/puzzleshelf/{label}-{uuid.uuid4().hex}"


@cache
def _create_session_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder for this session that is deleted when the application exits."""
    folder = f"{parent}/puzzleshelf-session-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def short_lived_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary folder under the checkpoint folder and delete it on exit."""
    folder = new_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def short_lived_steps(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Write the block's intermediate tables to a temporary folder that is deleted on exit.

    Yields ``materialize`` bound to the enclosing context, for tables that must outlive the block.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    with short_lived_folder(spark, "steps") as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield materialize_in_outer_scope
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to an intermediate table in the checkpoint folder and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table supports
    column pruning, and downstream joins are planned using its actual size.
    """
    return rows.sparkSession.read.schema(rows.schema).parquet(
        write_intermediate(rows, **options)
    )


def write_intermediate(rows: DataFrame, **options: str) -> str:
    """Write an intermediate table with the given Parquet writer options and return its path."""
    spark = rows.sparkSession
    folder = _scoped_scratch_folder.get() or _create_session_folder(
        spark, get_checkpoint_folder(spark)
    )
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(path)
    return path
