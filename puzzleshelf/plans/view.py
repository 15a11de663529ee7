"""Build the denormalized wide view over the base tables and derive the category tables from it."""

from collections.abc import Callable, Iterable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    element_at,
    isnotnull,
    isnull,
    when,
)

from puzzleshelf.functions.display import display_title, list_text, video_card
from puzzleshelf.functions.times import ceil_minutes, clock
from puzzleshelf.operators.facets import Selection
from puzzleshelf.operators.reshape import (
    collect_children,
    alias_columns,
    union_with_label,
)
from puzzleshelf.operators.skew import HotKeys, lookup
from puzzleshelf.plans.specs import (
    CATEGORY_TABLES,
    FACET_SOURCES,
    HEADINGS,
    LIST_COLUMNS,
    LISTED_CATEGORIES,
    PENCIL_PUZZLES,
    PRIMARY_KEYS,
    SUBTABLES,
    SUDOKU_PUZZLES,
    WIDE_VIEW,
    CategorySpec,
)
from puzzleshelf.sources.partitions import PARTITION, Partitioning
from puzzleshelf.sources.tables import BaseTables


def is_listed() -> Column:
    return col("super_category").isin(*LISTED_CATEGORIES)


def belongs_to_table(spec: CategorySpec) -> Column:
    """Return a category table's filter predicate, using the puzzle's category, not its video's."""
    in_category = col("super_category") == spec.category
    if spec.has_gas_date is None:
        return in_category
    return in_category & (isnotnull if spec.has_gas_date else isnull)("gas_date")


def category_table_names() -> Column:
    """Return an array of the names of the category tables that contain each puzzle."""
    names = [
        when(belongs_to_table(spec), name).otherwise("")
        for name, spec in CATEGORY_TABLES.items()
    ]
    return array_remove(array(*names), "")


def filter_base_tables(base: BaseTables, selections: Iterable[Selection]) -> BaseTables:
    """Filter the base tables to the videos and puzzles that match every array facet selection.

    Each value is filtered in its child table, where predicate pushdown applies, so that arrays
    are aggregated only for the matching parents.
    """
    tables = base.by_name()
    for facet, value in selections:
        if foreign_key := FACET_SOURCES.get(facet):
            matching_df = getattr(base, foreign_key.child).where(
                col(foreign_key.child_value) == value
            )
            tables |= {
                name: df.join(
                    matching_df.select(foreign_key.column), foreign_key.column, "semi"
                )
                for name, df in tables.items()
                if PRIMARY_KEYS[name][0] == foreign_key.column
            }
    return BaseTables(**tables)


def join_puzzle_details(
    base: BaseTables,
    predicate: Column,
    scope: Sequence[str] = (),
    hot_videos: HotKeys | None = None,
    layout: Partitioning = Partitioning(),
) -> DataFrame:
    """Join puzzles matching ``predicate`` to their video and solver, setter and subtype arrays.

    Puzzles without a video are dropped. Each child table is aggregated into arrays before the join,
    which avoids fan-out and lets Spark prune the joins of unused arrays. A missing array is null.
    ``scope`` lists extra join keys that distinguish catalogues stored in the same tables.

    If ``layout`` has multiple partitions, puzzles and child tables are co-partitioned by it, so the
    result has one partition per task without an additional shuffle.
    """
    puzzle_keys = [*scope, "puzzle_id"]
    video_keys = [*scope, "video_id"]
    solvers_df = collect_children(base.video_host, video_keys, "host", "solvers")
    videos_df = base.video.drop("video_type", "super_category")
    child_tables = {"setter": base.puzzle_setter, "subtype": base.puzzle_subtype}
    join_videos = partial(
        lookup, on=video_keys, spread_by=["puzzle_id"], hot=hot_videos
    )
    puzzles_df = base.puzzle.where(predicate)
    if layout.count == 1:
        for value_column, child_df in child_tables.items():
            arrays_df = collect_children(
                child_df, puzzle_keys, value_column, f"{value_column}s"
            )
            puzzles_df = puzzles_df.join(arrays_df, puzzle_keys, "left")
        return join_videos(puzzles_df, videos_df.join(solvers_df, video_keys, "left"))

    # Use sort-merge joins: these tables are large, but Spark can underestimate sheet projections.
    videos_df = videos_df.join(solvers_df.hint("merge"), video_keys, "left").hint(
        "merge"
    )
    puzzles_df = layout.deal(join_videos(puzzles_df, videos_df))
    join_keys = [PARTITION, *puzzle_keys]
    for value_column, child_df in child_tables.items():
        arrays_df = collect_children(
            layout.deal(child_df), join_keys, value_column, f"{value_column}s"
        )
        puzzles_df = puzzles_df.join(arrays_df.hint("merge"), join_keys, "left")
    return puzzles_df.drop(PARTITION)


@cache
def _display_columns() -> dict[str, Column]:
    return {
        "puzzle_title": display_title(
            "puzzle_title", "puzzle_type", "puzzle_id", "source_name"
        ),
        "video": video_card("video_title", "video_id", "video_link", "video_offset"),
        "video_length": clock("length_seconds"),
        "video_minutes": ceil_minutes("length_seconds"),
    }


def build_listed_puzzles(
    base: BaseTables, spec: CategorySpec | None = None
) -> DataFrame:
    """Return detail and display columns for all listed puzzles, or for one category table."""
    predicate = belongs_to_table(spec) if spec else is_listed()
    return join_puzzle_details(base, predicate).withColumns(_display_columns())


def build_wide_view(
    base: BaseTables,
    scope: Sequence[str] = (),
    hot_videos: HotKeys | None = None,
    layout: Partitioning = Partitioning(),
) -> DataFrame:
    """Return all listed puzzles with the thirteen user-facing columns.

    If the skewed video keys are passed as ``hot_videos``, defining the view reads no data.
    """
    details_df = join_puzzle_details(base, is_listed(), scope, hot_videos, layout)
    return details_df.withColumns(_display_columns()).select(*scope, *HEADINGS)


def build_category_table(
    base: BaseTables, spec: CategorySpec, selections: Iterable[Selection] = ()
) -> DataFrame:
    """Build a category table from base tables pre-filtered by the given facet selections."""
    return build_listed_puzzles(filter_base_tables(base, selections), spec).select(
        *spec.columns
    )


def category_tables(
    wide_df: DataFrame, scope: Sequence[str] = ()
) -> dict[str, DataFrame]:
    return {
        name: wide_df.where(belongs_to_table(spec)).select(*scope, *spec.columns)
        for name, spec in CATEGORY_TABLES.items()
    }


def assign_subtables(wide_df: DataFrame) -> DataFrame:
    """Return one row per listed puzzle, with its most specific category table as ``subtable``."""
    display_type = when(belongs_to_table(PENCIL_PUZZLES), col("puzzle_type"))
    derived_columns = alias_columns(
        subtable=element_at(category_table_names(), -1), puzzle_type=display_type
    )
    return wide_df.select(*derived_columns, *SUDOKU_PUZZLES.columns)


def union_subtables(load_table: Callable[[str], DataFrame]) -> DataFrame:
    """Union the category subtables to produce the same result as ``assign_subtables``."""
    combined_df = union_with_label(
        {name: load_table(name) for name in SUBTABLES[WIDE_VIEW]}, "subtable"
    )
    return combined_df.select("subtable", "puzzle_type", *SUDOKU_PUZZLES.columns)


def flatten_nested_columns(df: DataFrame) -> DataFrame:
    """Convert arrays to comma-separated strings and expand the video struct, for reporting."""

    def flatten_column(name: str) -> Column | str:
        if name in LIST_COLUMNS:
            return list_text(name).alias(name)
        return "video.*" if name == "video" else name

    return df.select(*map(flatten_column, df.columns))


def rename_to_headings(df: DataFrame) -> DataFrame:
    return df.toDF(*(HEADINGS.get(name, name) for name in df.columns))


def rename_from_headings(df: DataFrame) -> DataFrame:
    heading_to_column = {heading: name for name, heading in HEADINGS.items()}
    return df.toDF(*(heading_to_column.get(heading, heading) for heading in df.columns))
