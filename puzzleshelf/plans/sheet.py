"""Route the rows of a sheet and normalise them into the five base tables, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from puzzleshelf.functions import ColumnLike, links
from puzzleshelf.functions.cells import (
    blank_to_null,
    null_to_blank,
    sheet_date,
    whole_number,
)
from puzzleshelf.operators.ordering import with_position
from puzzleshelf.operators.reshape import unpivot_slots
from puzzleshelf.sources.layout import (
    AKA_SLOTS,
    EXTRA_MARKER,
    HOST_SLOTS,
    SETTER_SLOTS,
    SUBTYPE_SLOTS,
)
from puzzleshelf.sources.tables import BaseTables, read_table

ROUTING_COLUMNS = ("video_title", "video_link", "serial_no")


def route(sheet: DataFrame) -> DataFrame:
    """Add ``is_extra``, ``route``, ``video_id``, ``video_offset`` and ``puzzle_id`` to each row.

    A video's first puzzle starts at the beginning of the video, so only extra rows have an offset.
    """
    is_extra = null_to_blank("video_title").contains(EXTRA_MARKER)
    return sheet.withColumns(
        {
            "is_extra": is_extra,
            "route": links.link_route("video_link"),
            "video_id": links.video_id("video_link"),
            "video_offset": when(
                is_accepted() & is_extra, links.video_offset("video_link")
            ),
            "puzzle_id": whole_number("serial_no"),
        }
    )


def read_routed(spark: SparkSession, data_dir: str) -> DataFrame:
    return route(read_table(spark, data_dir, "sheet_rows"))


def is_accepted() -> Column:
    """Check whether a row is loaded as a puzzle. The predicate is pushed down to the Parquet scan."""
    return col("video_link").contains(links.VIDEO_MARKER)


def is_video_row() -> Column:
    """Check whether a routed row is also loaded as a video."""
    return is_accepted() & ~col("is_extra")


def link_warnings(routed: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return a warning for each link without a video id, except Shorts, which are skipped on purpose."""
    warning = lit("The link has no video id.").alias("warning")
    return routed.where(col("route") == links.BAD_LINK).select(
        *keep_columns, "video_link", warning
    )


def videos(routed: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    return routed.where(is_video_row()).select(
        *keep_columns,
        "video_id",
        "video_title",
        "video_type",
        "super_category",
        sheet_date("video_date").alias("video_date"),
        whole_number("length_seconds").alias("length_seconds"),
        "video_link",
    )


def puzzle_columns() -> list[ColumnLike]:
    """Return the typed puzzle columns to select from routed rows."""
    return [
        "puzzle_id",
        "puzzle_title",
        col("video_type").alias("puzzle_type"),
        "super_category",
        "video_id",
        "video_offset",
        "source_name",
        "collection_name",
        sheet_date("gas_date").alias("gas_date"),
        blank_to_null("gas_num").alias("gas_num"),
    ]


def extract_puzzles(routed: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    return routed.where(is_accepted()).select(*keep_columns, *puzzle_columns())


def hosts(routed: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    return unpivot_slots(
        routed.where(is_video_row()), [*keep_columns, "video_id"], host=HOST_SLOTS
    )


def subtypes(routed: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    return unpivot_slots(
        routed.where(is_accepted()), [*keep_columns, "puzzle_id"], subtype=SUBTYPE_SLOTS
    )


def setters(routed: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    accepted = routed.where(is_accepted())
    return unpivot_slots(
        accepted, [*keep_columns, "puzzle_id"], setter=SETTER_SLOTS, aka=AKA_SLOTS
    )


def normalise(routed: DataFrame, keep_columns: Sequence[str] = ()) -> BaseTables:
    """Split routed rows into the base tables, with ``keep_columns`` first. Duplicates are preserved."""
    return BaseTables(
        video=videos(routed, keep_columns),
        video_host=hosts(routed, keep_columns),
        puzzle=extract_puzzles(routed, keep_columns),
        puzzle_subtype=subtypes(routed, keep_columns),
        puzzle_setter=setters(routed, keep_columns),
    )


def with_load_order(routed: DataFrame) -> DataFrame:
    """Assign each row's ``load_place``: primary rows first, then extra rows, both in sheet order."""
    return with_position(
        routed.select("row_no", "is_extra"), ["is_extra", "row_no"], "load_place"
    )
