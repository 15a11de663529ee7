"""Create a Spark session and run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One build generates more classes than the default codegen cache holds, preventing any reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, compiling generated code needs a driver lookup for each name.
    "spark.sql.artifact.isolation.enabled": "false",
    # The streaming jobs keep every id they have seen in state, so the state must be off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, which do not affect query results."""
    builder = SparkSession.builder.appName("puzzleshelf")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently so that straggler tasks do not leave executors idle."""
    # Each thread needs its own copy of the job properties because Spark adds the query id to them.
    targets = (inheritable_thread_target(spark)(action) for action in actions)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def run_named(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run the actions with ``run_concurrently`` and return the results keyed by action name."""
    return dict(zip(actions, run_concurrently(spark, actions.values())))


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the block so concurrent actions do not race to fill the cache."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
