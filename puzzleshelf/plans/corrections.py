"""Apply manual corrections incrementally to a published catalogue between full rebuilds."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, isnull, lit, struct, when

from puzzleshelf.operators.checks import Totals, row_hash
from puzzleshelf.operators.key_filter import KeyFilter
from puzzleshelf.operators.merge import xor_bitmaps
from puzzleshelf.operators.reshape import alias_columns, union_by_name, union_with_label
from puzzleshelf.plans import storage
from puzzleshelf.plans.catalogue import Catalogue
from puzzleshelf.plans.edits import latest_edits, with_edits_applied
from puzzleshelf.plans.specs import CATEGORY_TABLES, KEY, RECORD_KEYS
from puzzleshelf.plans.storage import (
    DIGESTS,
    FACET_INDEX,
    AUXILIARY_LAYOUTS,
    VersionMetadata,
    patch_table_name,
)
from puzzleshelf.plans.view import (
    category_tables,
    flatten_nested_columns,
    union_subtables,
    build_wide_view,
)
from puzzleshelf.session import run_named, run_concurrently
from puzzleshelf.sources.keys import KeySet
from puzzleshelf.sources.partitions import StoredTable
from puzzleshelf.sources.scratch import materialize, short_lived_steps
from puzzleshelf.sources.tables import BASE_TABLES, BaseTables
from puzzleshelf.sources.versions import VersionedFolder

# These two tables allow late-arriving edits to be ordered correctly against earlier ones.
LATEST_EDITS = "latest_edits"
DELETED_PUZZLES = "deleted_puzzles"

Tables = Mapping[str, DataFrame]


def _collect_table_deltas(
    contents: VersionMetadata, before: Tables, after: Tables
) -> list[Row]:
    """Collect each changed table's affected ``partitions`` and its row count and hash sum deltas."""

    def to_deltas(name: str, rows: DataFrame, sign: int) -> DataFrame:
        partition = contents.tables[name].partitioning.number()
        return rows.select(
            *alias_columns(table_name=lit(name), partition=partition, n_rows=lit(sign)),
            (row_hash(rows).cast("decimal(20, 0)") * sign).alias("hash_sum"),
        )

    sums = [F.sum(name).alias(name) for name in Totals._fields]
    return (
        union_by_name(
            to_deltas(n, tables[n], sign)
            for n in after
            for tables, sign in ((before, -1), (after, 1))
        )
        .groupBy("table_name", "partition")
        .agg(*sums)
        .where("n_rows <> 0 OR hash_sum <> 0")
        .groupBy("table_name")
        .agg(collect_list("partition").alias("partitions"), *sums)
        .collect()
    )


def _rewrite_partitions(
    contents: VersionMetadata,
    edited: KeySet,
    before: Tables,
    after: Tables,
    folder: str,
) -> dict[str, StoredTable]:
    """Replace the edited puzzles' rows, rewriting only the partitions that changed."""
    spark = edited.rows.sparkSession

    def rewrite_table(delta: Row) -> StoredTable:
        name = delta.table_name
        changed_partitions = set(delta.partitions)
        table = contents.tables[name]
        updated_rows = after[name].where(
            table.partitioning.number().isin(changed_partitions)
        )
        rows = union_by_name(
            [updated_rows, edited.omit(table.read(spark, changed_partitions))]
        )
        written = storage.write_laid_out(
            {name: rows}, folder, {name: table.partitioning}
        )[name]
        n_rows, hash_sum = table.totals
        totals = Totals(n_rows + delta.n_rows, hash_sum + int(delta.hash_sum))
        return table.with_rewritten(changed_partitions, written, totals)

    deltas = _collect_table_deltas(contents, before, after)
    return run_named(
        spark, {delta.table_name: partial(rewrite_table, delta) for delta in deltas}
    )


def _write_patches(
    contents: VersionMetadata, before: Tables, after: Tables, folder: str
) -> dict[str, StoredTable]:
    """Write XOR patches that replace the old rows with the new ones in the index and digests."""
    spark = before["puzzle"].sparkSession

    def build_auxiliary(name: str, tables: Tables) -> DataFrame:
        base = {table: rows for table, rows in tables.items() if table in BASE_TABLES}
        return storage.build_auxiliary_table(
            name, base, union_subtables(tables.get), contents.digest_depth
        )

    def write_patch(name: str, xor_col: str) -> StoredTable:
        existing_patch = contents.read_if_any(spark, patch_table_name(name))
        rows = union_by_name(
            [
                build_auxiliary(name, before),
                build_auxiliary(name, after),
                *existing_patch,
            ]
        )
        return storage.store(
            xor_bitmaps(rows, xor_col),
            folder,
            patch_table_name(name),
            AUXILIARY_LAYOUTS[name],
        )

    targets = {FACET_INDEX: "bits", DIGESTS: "digest"}.items()
    return run_named(
        spark,
        {
            patch_table_name(name): partial(write_patch, name, xor_col)
            for name, xor_col in targets
        },
    )


def _build_corrected_tables(
    catalogue: Catalogue, puzzles: DataFrame, before: Tables
) -> dict[str, DataFrame]:
    """Return the corrected puzzles and their rebuilt category table rows."""
    video_keys = KeySet.of(puzzles.select("video_id"))
    base = BaseTables(
        video=catalogue.fetch("video", video_keys),
        video_host=catalogue.fetch("video_host", video_keys),
        puzzle=puzzles,
        puzzle_subtype=before["puzzle_subtype"],
        puzzle_setter=before["puzzle_setter"],
    )
    wide = materialize(build_wide_view(base, hot_videos=catalogue.contents.hot_videos))
    return {"puzzle": puzzles, **category_tables(wide)}


def apply_corrections(root: str, edits: DataFrame) -> None:
    """Apply the edits to the catalogue under ``root`` and publish the result as its next version.

    Edits may arrive out of order or more than once. Edited puzzles are fetched by key, and only
    changed partitions are rewritten; the rest are shared with the previous version. Puzzles,
    category tables, index, digests, row counts and release token are updated atomically.
    """
    spark = edits.sparkSession
    versions = VersionedFolder(edits.sparkSession, root)
    catalogue = Catalogue.at(spark, versions.current())
    contents = catalogue.contents

    def fetch_edited_rows(name: str) -> DataFrame:
        return materialize(catalogue.fetch(name, edited_keys))

    with short_lived_steps(spark), versions.new_version() as folder:
        edited_keys = KeySet.of(edits.select(KEY))
        puzzle_tables = [name for name, key in RECORD_KEYS.items() if key == KEY]
        before = run_named(
            spark, {name: partial(fetch_edited_rows, name) for name in puzzle_tables}
        )
        all_edits = latest_edits(edits, *contents.read_if_any(spark, LATEST_EDITS))
        stored_edits = storage.store(all_edits, folder, LATEST_EDITS)

        prior_deleted = union_by_name(
            [before["puzzle"].limit(0), *contents.read_if_any(spark, DELETED_PUZZLES)]
        )
        target_puzzles = union_by_name(
            [before["puzzle"], prior_deleted.join(edited_keys.rows, KEY, "semi")]
        )
        patched = materialize(
            with_edits_applied(target_puzzles, stored_edits.read(spark))
        )
        active, deleted = (
            patched.where(col("is_deleted") == flag).drop("is_deleted")
            for flag in (False, True)
        )
        after = _build_corrected_tables(catalogue, active, before)
        all_deleted = union_by_name(
            [deleted, prior_deleted.join(edited_keys.rows, KEY, "anti")]
        )
        writes = [
            partial(_rewrite_partitions, contents, edited_keys, before, after, folder),
            partial(_write_patches, contents, before, before | after, folder),
            partial(storage.store, all_deleted, folder, DELETED_PUZZLES),
        ]
        tables, patches, stored_deleted = run_concurrently(spark, writes)
        history = {LATEST_EDITS: stored_edits, DELETED_PUZZLES: stored_deleted}
        storage.finalize_version(
            spark, folder, contents.with_tables(tables | patches | history)
        )


def _get_corrected_key_filter(before: Catalogue, after: Catalogue) -> KeyFilter | None:
    """Return a filter for the puzzles to compare, or None unless the catalogues share a full build.

    The filter matches puzzles whose digests were changed by corrections, and those with a null or
    duplicate id.
    """
    catalogues = (before, after)
    if not all(catalogue.has(DIGESTS) for catalogue in catalogues):
        return None
    if before.contents.tables[DIGESTS] != after.contents.tables[DIGESTS]:
        return None
    spark = after.spark
    patch_name = patch_table_name(DIGESTS)
    patches = [
        rows
        for catalogue in catalogues
        for rows in catalogue.contents.read_if_any(spark, patch_name)
    ]
    id_counts = union_subtables(after.table).groupBy(KEY).count()
    candidates = [id_counts.where((col("count") > 1) | isnull(KEY))]
    if patches:
        candidates.append(xor_bitmaps(union_by_name(patches), "digest"))
    return KeyFilter.of(union_by_name(rows.select(KEY) for rows in candidates))


def diff_category_tables(
    before: Catalogue, after: Catalogue, columns: Sequence[str]
) -> DataFrame:
    """Compare ``columns`` and return the ``row_action`` and latest values per table and puzzle.

    Rows unaffected by corrections are read only from ``after`` and are not shuffled.
    """
    join_keys = ["table_name", KEY]

    def select_values(catalogue: Catalogue, alias: str) -> DataFrame:
        tables = {table: catalogue.table(table) for table in CATEGORY_TABLES}
        rows = flatten_nested_columns(union_with_label(tables, "table_name"))
        return rows.select(*join_keys, struct(*columns).alias(alias))

    old = select_values(before, "old")
    new = select_values(after, "new")
    unchanged = new.limit(0)
    if key_filter := _get_corrected_key_filter(before, after):
        (old, _), (new, unchanged) = key_filter.split(old, KEY), key_filter.split(
            new, KEY
        )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return (
        old.join(new, join_keys, "full")
        .select(
            *join_keys,
            action.alias("row_action"),
            coalesce("new", "old").alias("cells"),
        )
        .union(unchanged.select(*join_keys, lit("unchanged"), "new"))
        .select(*join_keys, "row_action", "cells.*")
    )
