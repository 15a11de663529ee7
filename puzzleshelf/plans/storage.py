"""Storage layout and writers for a published catalogue version.

In addition to its ten tables, a version stores a manifest of their row counts and fingerprints, a
facet index, a digest tree for comparing versions, and its build timestamp.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    current_timestamp,
    date_trunc,
    explode,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    unix_seconds,
)

from puzzleshelf.operators.checks import (
    Totals,
    fingerprint,
    row_hash,
    totals_aggregates,
)
from puzzleshelf.operators.digest_tree import build_digest_tree, compute_tree_depth
from puzzleshelf.operators.reshape import union_by_name, union_with_label
from puzzleshelf.operators.skew import HotKeys, find_hot_keys
from puzzleshelf.plans.facet_index import INDEX_LAYOUT, build_postings
from puzzleshelf.plans.specs import (
    BUILD_STAMP,
    CATEGORY_TABLES,
    KEY,
    LOOKUP_COLUMNS,
    MANIFEST,
    RECORD_KEYS,
    SUDOKU_PUZZLES,
    TABLE_SPECS,
    WIDE_VIEW,
)
from puzzleshelf.plans.view import category_tables, assign_subtables, build_wide_view
from puzzleshelf.session import run_named, run_concurrently
from puzzleshelf.sources.clustering import Clustering, write_clustered
from puzzleshelf.sources.files import read_text_file, write_text_file
from puzzleshelf.sources.partitions import Partitioning, StoredTable, write_partitioned
from puzzleshelf.sources.scratch import (
    COMPRESSION_OPTIONS,
    materialize,
    short_lived_steps,
)
from puzzleshelf.sources.tables import BASE_TABLES, BaseTables, table_path, write_table

CONTENTS_FILE = "contents.json"
FACET_INDEX, DIGESTS = "facet_index", "digests"
AUXILIARY_LAYOUTS = {FACET_INDEX: INDEX_LAYOUT, DIGESTS: Clustering(("level", "start"))}

PARTITION_KEYS_SETTING = "spark.puzzleshelf.keysPerPartition"
DEFAULT_PARTITION_KEYS = 250_000

_RANGES_PER_PARTITION = 16


def patch_table_name(side_table: str) -> str:
    """Return the name of the table of XOR corrections to the index or digests since the build."""
    return f"{side_table}_patch"


@dataclass(frozen=True)
class VersionMetadata:
    """The metadata needed to read a version's tables.

    ``tables`` may reference data stored in earlier versions. ``scope`` names the column that
    identifies the sheet in a multi-sheet version; such a version is sorted by sheet and needs
    neither an index nor digests.
    """

    tables: Mapping[str, StoredTable]
    hot_videos: HotKeys
    scope: Sequence[str] = ()
    digest_depth: int = 0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        root = folder.rpartition("/")[0]

        def table_from_json(
            schema: str, folders: dict, partitioning: list, totals: list
        ) -> StoredTable:
            folders = {
                f"{root}/{path}": partitions for path, partitions in folders.items()
            }
            totals = Totals(*totals) if totals else None
            return StoredTable(schema, folders, Partitioning(*partitioning), totals)

        payload = json.loads(read_text_file(spark, f"{folder}/{CONTENTS_FILE}"))
        tables = {
            name: table_from_json(**entry) for name, entry in payload["tables"].items()
        }
        hot_videos = HotKeys(dict(payload["hot_videos"]))
        return cls(tables, hot_videos, payload["scope"], payload["digest_depth"])

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the metadata as JSON, with paths relative to the catalogue root so it can be moved."""
        root = folder.rpartition("/")[0]

        def table_to_json(table: StoredTable) -> dict:
            folders = {
                path.removeprefix(f"{root}/"): partitions
                for path, partitions in table.folders.items()
            }
            return asdict(replace(table, folders=folders))

        payload = {
            "tables": {
                name: table_to_json(table) for name, table in self.tables.items()
            },
            "hot_videos": list(self.hot_videos.pieces_by_hash.items()),
            "scope": list(self.scope),
            "digest_depth": self.digest_depth,
        }
        write_text_file(spark, f"{folder}/{CONTENTS_FILE}", json.dumps(payload))

    def with_tables(self, tables: Mapping[str, StoredTable]) -> Self:
        return replace(self, tables={**self.tables, **tables})

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self.tables[name].read(spark)

    def read_if_any(self, spark: SparkSession, name: str) -> list[DataFrame]:
        return [self.read(spark, name)] if name in self.tables else []

    def read_with_patch(self, spark: SparkSession, side_table: str) -> DataFrame:
        """Union the index or digests with any patch. Rows differing only in their bits combine by XOR."""
        return union_by_name(
            [
                self.read(spark, side_table),
                *self.read_if_any(spark, patch_table_name(side_table)),
            ]
        )


def store(
    rows: DataFrame, folder: str, name: str, layout: Clustering | None = None
) -> StoredTable:
    """Write an unpartitioned table, clustered by ``layout`` if given."""
    write = partial(write_clustered, clustering=layout) if layout else write_table
    return StoredTable.whole(write(rows, folder, name), table_path(folder, name))


def build_auxiliary_table(
    name: str,
    base: Mapping[str, DataFrame],
    listed_puzzles: DataFrame,
    digest_depth: int,
    n_ranges: int = 1,
) -> DataFrame:
    """Build the facet index or digest tree from base table rows and their subtable-tagged puzzles."""
    if name == FACET_INDEX:
        return build_postings(listed_puzzles, n_ranges)
    tables = {**base, WIDE_VIEW: listed_puzzles}
    keys = {**RECORD_KEYS, WIDE_VIEW: KEY}
    return build_digest_tree(tables, keys, digest_depth, n_ranges)


def count_keys(base: BaseTables) -> int:
    return base.puzzle.select().union(base.video.select()).count()


def plan_partitioning(spark: SparkSession, n_keys: int) -> dict[str, Partitioning]:
    """Choose each table's partitioning: matching key buckets for base tables, id ranges for the rest."""
    keys_per_partition = int(
        spark.conf.get(PARTITION_KEYS_SETTING, str(DEFAULT_PARTITION_KEYS))
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_partitions = min(max(math.ceil(n_keys / keys_per_partition), 1), max_buckets)
    range_bits = max((keys_per_partition // _RANGES_PER_PARTITION).bit_length() - 1, 1)
    return {
        name: Partitioning(
            key, n_partitions, range_bits if name in CATEGORY_TABLES else 0
        )
        for name, key in RECORD_KEYS.items()
    }


def write_laid_out(
    tables: Mapping[str, DataFrame],
    folder: str,
    layouts: Mapping[str, Partitioning],
    is_dealt: bool = False,
) -> dict[str, StoredTable]:
    """Write base or category tables concurrently, each clustered by its lookup columns."""

    def write(name: str) -> StoredTable:
        path = table_path(folder, name)
        return write_partitioned(
            tables[name], path, layouts[name], LOOKUP_COLUMNS[name], is_dealt
        )

    spark = next(iter(tables.values())).sparkSession
    return run_named(spark, {name: partial(write, name) for name in tables})


def _build_manifest(totals: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """List each table's row count, fingerprint and hidden flag, with one ``release_token`` per scope."""
    entry = struct("table_name", "n_rows", "fingerprint")
    entries = sort_array(collect_list(entry).over(Window.partitionBy(*scope)))
    return totals.withColumn("fingerprint", fingerprint()).select(
        *scope,
        "table_name",
        "n_rows",
        col("table_name").isin(*BASE_TABLES).alias("is_hidden"),
        "fingerprint",
        sha2(to_json(entries), 256).alias("release_token"),
    )


def _write_build_stamp(
    spark: SparkSession, folder: str, contents: VersionMetadata
) -> None:
    stamp = StoredTable.whole(
        write_stamp(spark, folder), table_path(folder, BUILD_STAMP)
    )
    contents.with_tables({BUILD_STAMP: stamp}).save(spark, folder)


def finalize_version(
    spark: SparkSession, folder: str, contents: VersionMetadata
) -> DataFrame:
    """Finalise a version and return its manifest, built from stored totals without a table scan."""
    n_rows, hash_sums = zip(*(contents.tables[name].totals for name in RECORD_KEYS))
    totals = pa.table(
        [list(RECORD_KEYS), n_rows, pa.array(hash_sums, pa.decimal128(38))],
        ["table_name", *Totals._fields],
    )
    manifest = store(
        _build_manifest(spark.createDataFrame(totals).coalesce(1)), folder, MANIFEST
    )
    _write_build_stamp(spark, folder, contents.with_tables({MANIFEST: manifest}))
    return manifest.read(spark)


def _find_hot_video_keys(base: BaseTables, scope: Sequence[str] = ()) -> HotKeys:
    return find_hot_keys(base.puzzle, [*scope, "video_id"])


def write_catalogue(base: BaseTables, folder: str) -> DataFrame:
    """Write a full catalogue as a new version and return its stored manifest."""
    spark = base.puzzle.sparkSession
    n_keys, hot_videos = run_concurrently(
        spark, [partial(f, base) for f in (count_keys, _find_hot_video_keys)]
    )
    layouts = plan_partitioning(spark, n_keys)
    depth = compute_tree_depth(n_keys)
    range_layout = layouts[SUDOKU_PUZZLES.name]

    def write_auxiliary(name: str, listed_puzzles: DataFrame) -> StoredTable:
        rows = build_auxiliary_table(
            name, base.by_name(), listed_puzzles, depth, range_layout.count
        )
        return store(
            rows,
            folder,
            name,
            replace(AUXILIARY_LAYOUTS[name], is_ranged=range_layout.count > 1),
        )

    def write_derived() -> VersionMetadata:
        wide = materialize(
            build_wide_view(base, hot_videos=hot_videos, layout=range_layout),
            **COMPRESSION_OPTIONS,
        )
        listed_puzzles = assign_subtables(wide)
        tasks = [
            partial(
                run_named,
                spark,
                {
                    n: partial(write_auxiliary, n, listed_puzzles)
                    for n in AUXILIARY_LAYOUTS
                },
            ),
            partial(
                write_laid_out, category_tables(wide), folder, layouts, is_dealt=True
            ),
        ]
        stored_auxiliary, stored_categories = run_concurrently(spark, tasks)
        return VersionMetadata(
            stored_categories | stored_auxiliary, hot_videos, digest_depth=depth
        )

    with short_lived_steps(spark):
        write_base = partial(write_laid_out, base.by_name(), folder, layouts)
        contents, stored_base = run_concurrently(spark, [write_derived, write_base])
    return finalize_version(spark, folder, contents.with_tables(stored_base))


def write_sheet_catalogues(base: BaseTables, folder: str, sheets: DataFrame) -> None:
    """Write the catalogues of many small ``sheets`` to shared tables in a new version.

    ``sheets`` has a single column, which the base tables must also contain. The manifest has rows
    for every sheet.
    """
    spark, scope = sheets.sparkSession, sheets.columns

    def build_write_tasks(tables: Mapping[str, DataFrame]) -> dict[str, partial]:
        layouts = {
            name: Clustering((*scope, *TABLE_SPECS[name].key)) for name in tables
        }
        return {
            name: partial(store, tables[name], folder, name, layouts[name])
            for name in tables
        }

    def write_manifest(tables: Mapping[str, DataFrame]) -> StoredTable:
        hashes = {
            name: rows.select(*scope, row_hash(rows, scope))
            for name, rows in tables.items()
        }
        sheet_table_pairs = sheets.withColumn("table_name", explode(lit(list(tables))))
        totals = (
            union_by_name([union_with_label(hashes, "table_name"), sheet_table_pairs])
            .groupBy(*sheet_table_pairs.columns)
            .agg(*totals_aggregates(col("row_hash")))
        )
        return store(_build_manifest(totals, scope), folder, MANIFEST)

    def write_derived() -> VersionMetadata:
        hot_videos = _find_hot_video_keys(base, scope)
        categories = category_tables(
            materialize(build_wide_view(base, scope, hot_videos)), scope
        )
        manifest_task = {MANIFEST: partial(write_manifest, base.by_name() | categories)}
        return VersionMetadata(
            run_named(spark, manifest_task | build_write_tasks(categories)),
            hot_videos,
            scope,
        )

    write_base = partial(run_named, spark, build_write_tasks(base.by_name()))
    contents, stored_base = run_concurrently(spark, [write_derived, write_base])
    _write_build_stamp(spark, folder, contents.with_tables(stored_base))


def write_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Record the build time. This is the last table that a build writes."""
    now = date_trunc("second", current_timestamp()).alias("last_updated_utc")
    return write_table(spark.range(1, numPartitions=1).select(now), folder, BUILD_STAMP)


def get_build_time(stamp: DataFrame) -> datetime:
    return datetime.fromtimestamp(
        stamp.select(unix_seconds("last_updated_utc")).first()[0], UTC
    )
