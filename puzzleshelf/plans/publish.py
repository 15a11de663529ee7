"""Publish stored base tables for readers: category tables, releases and clustered copies."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    size,
    zeroifnull,
)

from puzzleshelf.functions.display import count_text, format_thousands
from puzzleshelf.operators.checks import count_table_rows
from puzzleshelf.operators.reshape import (
    explode_entries,
    alias_columns,
    union_by_name,
    union_with_label,
)
from puzzleshelf.operators.skew import HotKeys
from puzzleshelf.plans.specs import BUILD_STAMP, CATEGORY_TABLES
from puzzleshelf.plans.storage import (
    VersionMetadata,
    get_build_time,
    count_keys,
    plan_partitioning,
    write_catalogue,
    write_laid_out,
    write_stamp,
)
from puzzleshelf.plans.view import (
    category_tables,
    build_listed_puzzles,
    category_table_names,
    build_wide_view,
)
from puzzleshelf.sources.partitions import StoredTable
from puzzleshelf.sources.scratch import materialize, short_lived_steps
from puzzleshelf.sources.tables import BASE_TABLES, BaseTables, table_path
from puzzleshelf.sources.versions import VersionedFolder


class Publication(NamedTuple):
    tables: dict[str, DataFrame]
    built_at: datetime


def publish_categories(base: BaseTables, root: str) -> Publication:
    """Publish the five category tables as a new version and read them back with the build time."""
    spark = base.puzzle.sparkSession
    with short_lived_steps(spark), VersionedFolder(spark, root).new_version() as folder:
        wide = materialize(build_wide_view(base))
        tables = write_laid_out(
            category_tables(wide), folder, plan_partitioning(spark, wide.count())
        )
        build_stamp = StoredTable.whole(
            write_stamp(spark, folder), table_path(folder, BUILD_STAMP)
        )
        VersionMetadata(tables | {BUILD_STAMP: build_stamp}, HotKeys({})).save(
            spark, folder
        )
    return open_categories(spark, root)


def open_categories(spark: SparkSession, root: str) -> Publication:
    """Load the current version of the category tables under ``root``, with its build time."""
    metadata = VersionMetadata.load(spark, VersionedFolder(spark, root).current())
    tables = {name: metadata.read(spark, name) for name in CATEGORY_TABLES}
    return Publication(tables, get_build_time(metadata.read(spark, BUILD_STAMP)))


def package(base: BaseTables, root: str) -> DataFrame:
    """Publish all ten tables with their manifest as the next release, and return the manifest.

    The token excludes the build time, so a rebuild with no changes does not invalidate caches.
    """
    with VersionedFolder(base.puzzle.sparkSession, root).new_version() as folder:
        return write_catalogue(base, folder)


def summarise(base: BaseTables) -> DataFrame:
    """Return object and row counts for visible tables, hidden tables and views."""

    def build_summary_row(totals: DataFrame, n_objects: int, noun: str) -> DataFrame:
        rows_text = concat(format_thousands("n_rows"), lit(" rows"))
        text = concat_ws(" in ", rows_text, count_text(lit(n_objects), noun))
        return totals.select(
            *alias_columns(n_objects=lit(n_objects), n_rows="n_rows", summary_text=text)
        )

    visible = build_listed_puzzles(base).agg(
        zeroifnull(F.sum(size(category_table_names()))).alias("n_rows")
    )
    # The build stamp counts as a single-row hidden table.
    hidden = count_table_rows(base.by_name()).agg((F.sum("n_rows") + 1).alias("n_rows"))
    uncounted = base.puzzle.sparkSession.sql("SELECT CAST(NULL AS bigint) AS n_rows")
    summary_rows = {
        "visible": build_summary_row(visible, len(CATEGORY_TABLES), "table"),
        "hidden": build_summary_row(hidden, len(BASE_TABLES) + 1, "hidden table"),
        "view": build_summary_row(uncounted, 1, "view"),
    }
    return union_with_label(summary_rows, "kind")


def publish_clustered_tables(base: BaseTables, root: str) -> BaseTables:
    """Publish copies of the base tables, clustered for lookups, as a new version."""
    spark = base.puzzle.sparkSession
    with VersionedFolder(spark, root).new_version() as folder:
        tables = write_laid_out(
            base.by_name(), folder, plan_partitioning(spark, count_keys(base))
        )
    return BaseTables(**{name: table.read(spark) for name, table in tables.items()})


def measure_lookup_selectivity(
    base: BaseTables, lookups: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Return each lookup's match count with the row, null and distinct counts of its column.

    Each lookup runs as a separate scan to allow predicate pushdown.
    """
    tables = base.by_name()
    match_counts = [
        tables[table]
        .where(predicate)
        .select(
            *alias_columns(
                table_name=lit(table), column_name=lit(column), n_matching=count("*")
            )
        )
        for (table, column), predicate in lookups.items()
    ]

    def unpivot_lookup_columns(table: str) -> DataFrame:
        string_columns = {
            name: col(name).cast("string")
            for table_name, name in lookups
            if table_name == table
        }
        return tables[table].select(
            explode_entries(string_columns).alias("column_name", "cell")
        )

    aggregates = {"n_stored": count("*"), "n_null": count_if(isnull("cell"))}
    column_stats = (
        union_with_label(
            {table: unpivot_lookup_columns(table) for table, _ in lookups}, "table_name"
        )
        .groupBy("table_name", "column_name")
        .agg(*alias_columns(**aggregates, n_distinct=count_distinct("cell")))
    )
    return (
        union_by_name(match_counts)
        .join(column_stats, ["table_name", "column_name"], "left")
        .fillna(0)
    )
