"""Incrementally updated tables whose cost per batch scales with the number of changed rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    isnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from puzzleshelf.operators.reshape import union_by_name
from puzzleshelf.operators.skew import lookup
from puzzleshelf.sources.tables import empty_table, table_path, write_tables
from puzzleshelf.sources.versions import VersionedFolder

BUCKETS = 1024
MERGE_WIDTH = 4


@dataclass(frozen=True)
class LoggedTable:
    """A change log table. Rows are upserted by ``key``, or appended if there is no key.

    Rows are sorted by the hash bucket of the ``filed_by`` column, which must be immutable for a
    given key. A read filtered on that column skips the files and pages of all other buckets.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    filed_by: str | None = None

    def with_deletions(self, upserts: DataFrame, deleted: DataFrame) -> DataFrame:
        """Combine ``upserts`` with tombstones for the keys in ``deleted`` into one batch."""
        tombstone_columns = dict.fromkeys([*self.key, *filter(None, [self.filed_by])])
        return union_by_name(
            [upserts, deleted.select(*tombstone_columns, lit(True).alias("_deleted"))]
        )

    def bucket(self) -> Column:
        data_type = StructType.fromDDL(self.schema)[self.filed_by].dataType
        return pmod(F.hash(col(self.filed_by).cast(data_type)), BUCKETS)


def _get_run_batch_ids(n_batches: int) -> list[int]:
    """Return the ids of the batches whose folders together cover the first ``n_batches``.

    Compaction is tiered: every ``MERGE_WIDTH`` runs of the same length are merged into one.
    """
    batch_ids, run_length = [], 1
    while n_batches:
        if n_batches % (run_length * MERGE_WIDTH):
            batch_ids.append(n_batches - 1)
            n_batches -= run_length
        else:
            run_length *= MERGE_WIDTH
    return batch_ids


class ChangeLog:
    """A set of tables to which each batch commits its changes atomically.

    Batches are numbered consecutively from 0, and each writes every table in the set. Earlier
    batches are compacted into later ones as the log grows, so a read opens O(log n) folders and
    a row is rewritten O(log n) times.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, root)

    def next_batch(self) -> int:
        return self._folder.next_number()

    def _stored(self, table: LoggedTable, run_ids: Sequence[int]) -> DataFrame:
        schema = f"{table.schema}, _batch bigint, _deleted boolean, _bucket int"
        paths = [
            table_path(run.folder, table.name) for run in self._folder.versions(run_ids)
        ]
        return self._spark.read.schema(schema).parquet(*paths)

    def read(self, table: LoggedTable, matching: DataFrame | None = None) -> DataFrame:
        """Return the table as of the last committed batch, or an empty table if there is none.

        ``matching`` holds distinct values of columns that are immutable for a given key. Other rows
        are filtered out before the batches are merged, and other buckets are skipped in the scan.
        """
        run_ids = _get_run_batch_ids(self.next_batch())
        if not run_ids:
            return empty_table(self._spark, table.schema)
        rows = self._stored(table, run_ids)
        columns = StructType.fromDDL(table.schema).names
        if matching is not None:
            if table.filed_by in matching.columns:
                buckets = matching.agg(collect_set(table.bucket())).first()[0]
                rows = rows.where(
                    f"_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
                )
            key_columns = table.key or columns
            rows = lookup(
                rows, matching, matching.columns, "semi", spread_by=key_columns
            )
        if table.key and len(run_ids) > 1:
            rows = _get_latest_per_key(rows, table)
        return rows.where(isnull("_deleted")).select(*columns)

    def commit(self, changes: Mapping[LoggedTable, DataFrame]) -> None:
        """Commit ``changes`` as the next batch."""
        batch_id = self.next_batch()
        active_runs = _get_run_batch_ids(batch_id + 1)
        runs_to_compact = [
            run for run in _get_run_batch_ids(batch_id) if run not in active_runs
        ]
        tables = {}
        for table, changed_rows in changes.items():
            rows = changed_rows.withColumn("_batch", lit(batch_id).cast("bigint"))
            if runs_to_compact:
                rows = union_by_name([rows, self._stored(table, runs_to_compact)])
                rows = _get_latest_per_key(rows, table) if table.key else rows
                if active_runs == [batch_id]:
                    # Drop tombstones, since no older run remains for them to apply to.
                    rows = rows.where(isnull("_deleted"))
            if table.filed_by:
                rows = rows.withColumn("_bucket", table.bucket())
                if runs_to_compact:
                    rows = rows.repartitionByRange("_bucket", xxhash64(*rows.columns))
                rows = rows.sortWithinPartitions("_bucket")
            tables[table.name] = rows
        with self._folder.new_version(batch_id) as folder:
            write_tables(tables, folder)


def _get_latest_per_key(rows: DataFrame, table: LoggedTable) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy(*table.key).orderBy(desc("_batch"))
    )
    return rows.withColumn("_age", recency_rank).where("_age = 1").drop("_age")
