"""Tables that are hash-partitioned by key, with one folder per partition.

A key lookup reads a single partition. Tables with the same bucketing can be grouped and joined on
their key without a shuffle. A new table version rewrites only the changed partitions and reuses
the folders of all others.
"""

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, shiftright

from puzzleshelf.functions import quoted, text_literal
from puzzleshelf.operators.checks import Totals, observe_totals
from puzzleshelf.operators.z_order import sort_by_z_order
from puzzleshelf.sources.clustering import SMALL_PAGE_OPTIONS
from puzzleshelf.sources.files import list_names, qualify_path
from puzzleshelf.sources.keys import KeySet
from puzzleshelf.sources.scratch import COMPRESSION_OPTIONS
from puzzleshelf.sources.tables import empty_table

PARTITION = "part"
# With this many buckets, key lookups are already fast, so Z-order only by the other lookup columns.
_MANY_BUCKETS = 32
_ROW_GROUP_ROWS = 8192


class Partitioning(NamedTuple):
    """Hash partitioning on ``key`` into ``count`` partitions, matching Spark's bucketing.

    With ``range_bits``, that many low bits of a numeric key are dropped before hashing, so nearby
    keys are co-located. In both modes, gaps or dense ranges in the keys do not cause skew.
    """

    key: str | None = None
    count: int = 1
    range_bits: int = 0

    @property
    def is_bucketed(self) -> bool:
        return self.count > 1 and not self.range_bits

    def number(self) -> Column:
        hash_key = (
            shiftright(self.key, self.range_bits) if self.range_bits else self.key
        )
        return pmod(F.hash(hash_key), self.count)

    def deal(self, df: DataFrame) -> DataFrame:
        """Add the partition ID as column ``PARTITION`` and assign each partition to one task."""
        with_id = df.withColumn(PARTITION, self.number())
        return (
            with_id.repartitionById(self.count, PARTITION)
            if self.count > 1
            else with_id.coalesce(1)
        )


@dataclass(frozen=True)
class StoredTable:
    """One version of a table. ``folders`` maps each folder to the partition IDs read from it."""

    schema: str
    folders: Mapping[str, Sequence[int]]
    partitioning: Partitioning = Partitioning()
    totals: Totals | None = None

    @classmethod
    def whole(cls, df: DataFrame, path: str) -> Self:
        """Describe an unpartitioned table that was written to ``path``."""
        return cls(df.schema.toNullable().toDDL(), {path: [0]})

    def paths(self) -> dict[int, str]:
        """Map partition IDs to paths. Empty partitions may be omitted."""
        return {
            part_id: (
                f"{folder}/{PARTITION}={part_id}"
                if self.partitioning.count > 1
                else folder
            )
            for folder, part_ids in self.folders.items()
            for part_id in part_ids
        }

    def read(
        self, spark: SparkSession, partitions: Collection[int] | None = None
    ) -> DataFrame:
        paths = [
            path
            for n, path in self.paths().items()
            if partitions is None or n in partitions
        ]
        if not paths:
            return empty_table(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*paths)

    def read_near(self, keys: KeySet) -> DataFrame:
        """Read the partitions that may contain the keys, pruning the rest before file listing."""
        part_ids = (
            keys.values_of(self.partitioning.number())
            if self.partitioning.count > 1
            else None
        )
        return self.read(keys.rows.sparkSession, part_ids)

    def read_bucketed(self, spark: SparkSession) -> DataFrame:
        """Read the table so that Spark knows it is bucketed by its key.

        Bucketing metadata requires an entry in the session catalog. The entry's name is derived
        from the immutable folders, so any number of readers can create and share it.
        """
        key, count, _ = self.partitioning
        if not (self.partitioning.is_bucketed and self.folders):
            return self.read(spark).coalesce(count)
        table = replace(
            self, folders={qualify_path(spark, f): n for f, n in self.folders.items()}
        )
        name = f"puzzleshelf_{sha256(repr(table.folders).encode()).hexdigest()[:32]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.schema}, {PARTITION} INT) USING parquet "
            f"PARTITIONED BY ({PARTITION}) CLUSTERED BY ({quoted(key)}) INTO {count} BUCKETS "
            f"LOCATION {text_literal(max(table.folders))}"
        )
        partition_specs = (
            f"PARTITION ({PARTITION} = {part_id}) LOCATION {text_literal(path)}"
            for part_id, path in table.paths().items()
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_specs)}")
        return spark.table(name).drop(PARTITION)

    def with_rewritten(
        self, partitions: Collection[int], new: Self, totals: Totals
    ) -> Self:
        """Return the next version, with the given partitions replaced by those of ``new``."""
        unchanged = {
            f: [n for n in ids if n not in partitions]
            for f, ids in self.folders.items()
        }
        folders = {
            folder: ids for folder, ids in (unchanged | new.folders).items() if ids
        }
        return replace(self, folders=folders, totals=totals)


def _parquet_options(key: str, lookup_cols: Sequence[str]) -> dict[str, object]:
    """Return Parquet writer options tuned for data skipping on the lookup columns.

    Page min/max statistics are less selective when rows are not sorted by a single column. Small
    row groups compensate: Bloom filters skip groups by key, and dictionaries by rare value.
    """
    if set(lookup_cols) == {key}:
        return SMALL_PAGE_OPTIONS
    return SMALL_PAGE_OPTIONS | {
        "parquet.block.row.count.limit": _ROW_GROUP_ROWS,
        f"parquet.bloom.filter.expected.ndv#{key}": _ROW_GROUP_ROWS,
    }


def _write_buckets(
    spark: SparkSession, writer: DataFrameWriter, path: str, partitioning: Partitioning
) -> None:
    """Write buckets via a named table, as Spark requires, then drop it and keep its files."""
    name = f"puzzleshelf_{uuid.uuid4().hex}"
    writer.bucketBy(partitioning.count, partitioning.key)
    writer.saveAsTable(name, "parquet", path=qualify_path(spark, path))
    spark.sql(f"DROP TABLE {name}")


def write_partitioned(
    df: DataFrame,
    path: str,
    partitioning: Partitioning,
    lookup_cols: Sequence[str],
    is_dealt: bool = False,
) -> StoredTable:
    """Write a new table in one shuffle, collecting its totals during the write.

    Each partition is Z-ordered by ``lookup_cols``, so a filter on any of them skips most pages.
    Set ``is_dealt`` if the source already has one file per partition, to avoid repartitioning.
    """
    spark, count = df.sparkSession, partitioning.count
    if is_dealt and count > 1 and set(lookup_cols) == {partitioning.key}:
        partitioned_df = df.withColumn(PARTITION, partitioning.number())
    else:
        partitioned_df = partitioning.deal(df)
    if partitioning.is_bucketed and count >= _MANY_BUCKETS:
        lookup_cols = [
            name for name in lookup_cols if name != partitioning.key
        ] or lookup_cols
    sorted_df = sort_by_z_order(
        partitioned_df, lookup_cols, PARTITION, ties=partitioning.key
    )
    # Observe in the final stage, where retried tasks are not double-counted.
    observed_df, get_totals = observe_totals(sorted_df, besides=[PARTITION])
    options = _parquet_options(partitioning.key, lookup_cols)
    if count == 1:
        observed_df.drop(PARTITION).write.options(**options).parquet(path)
        return replace(
            StoredTable.whole(df, path), partitioning=partitioning, totals=get_totals()
        )

    writer = observed_df.write.options(**options, **COMPRESSION_OPTIONS).partitionBy(
        PARTITION
    )
    if partitioning.is_bucketed:
        _write_buckets(spark, writer, path, partitioning)
    else:
        writer.parquet(path)
    split_names = (name.partition("=") for name in list_names(spark, path))
    written_ids = sorted(
        int(part_id) for column, _, part_id in split_names if column == PARTITION
    )
    folders = {path: written_ids} if written_ids else {}
    return StoredTable(
        df.schema.toNullable().toDDL(), folders, partitioning, get_totals()
    )
