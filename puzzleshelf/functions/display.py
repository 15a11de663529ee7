"""Format catalogue values for display."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_number,
    lit,
    struct,
    when,
)

from puzzleshelf.functions import ColumnLike, as_column
from puzzleshelf.functions.cells import blank_to_null, null_to_blank
from puzzleshelf.functions.links import deep_link, thumbnail


def display_title(
    title: ColumnLike, kind: ColumnLike, number: ColumnLike, source: ColumnLike
) -> Column:
    """Return the title, falling back to e.g. ``Sudoku #12`` or ``Sudoku #12 (source)``."""
    source_suffix = null_to_blank(concat(lit(" ("), blank_to_null(source), lit(")")))
    fallback = concat(kind, lit(" #"), as_column(number).cast("string"), source_suffix)
    return coalesce(blank_to_null(title), fallback)


def video_card(
    title: ColumnLike, video_id: ColumnLike, link: ColumnLike, offset: ColumnLike
) -> Column:
    """Build the struct used to render a captioned thumbnail that links to the puzzle."""
    return struct(
        as_column(title).alias("alt"),
        as_column(title).alias("caption"),
        thumbnail(video_id).alias("img_src"),
        deep_link(link, offset).alias("href"),
    )


def list_text(values: ColumnLike) -> Column:
    """Join an array into a comma-separated string. A null array stays null."""
    return array_join(values, ", ")


def format_thousands(number: ColumnLike) -> Column:
    return format_number(number, 0)


def count_text(count: ColumnLike, noun: str) -> Column:
    """Format a count with a singular or plural noun, e.g. ``1 row`` or ``1,200 rows``."""
    suffix = when(as_column(count) == 1, f" {noun}").otherwise(f" {noun}s")
    return concat(format_thousands(count), suffix)


def label_text(value: ColumnLike) -> Column:
    """Replace a null or empty value with a dash so that the label stays clickable."""
    return coalesce(blank_to_null(value), lit("-"))


def append_unit(value: ColumnLike, unit: Column) -> Column:
    """Append the unit to the value, unless the unit is null."""
    return concat(value, null_to_blank(concat(lit(" "), unit)))
