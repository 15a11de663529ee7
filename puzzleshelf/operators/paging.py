"""Keyset (cursor-based) pagination over a chosen sort column.

Nulls sort lowest, and ties are broken by ascending key in both sort directions. Each page is a
top-k of the rows after its cursor, so later pages cost no more than the first and no full sort is
needed.
"""

import json
from collections.abc import Sequence
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc,
    asc_nulls_first,
    col,
    collect_list,
    desc_nulls_last,
    from_json,
    get,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import DataType

from puzzleshelf.functions import ColumnLike, as_column, quoted
from puzzleshelf.functions.json_text import to_json
from puzzleshelf.functions.times import floor_div
from puzzleshelf.operators.ordering import with_position

DEFAULT_PAGE_SIZE = 100


class Sort(NamedTuple):
    column: str
    descending: bool = False


class Cursor(NamedTuple):
    """The sort value and key of a page's last row, as typed values or strings."""

    value: Any
    key: Sequence[Any]

    @classmethod
    def parse(cls, text: str, sort: Sort, key: Sequence[str]) -> Self:
        """Parse the ``next_cursor`` of a page with the same sort and key."""
        try:
            fields = json.loads(text)
            return cls(fields[sort.column], [fields[name] for name in key])
        except (ValueError, TypeError, KeyError) as error:
            raise ValueError(
                f"{text!r} is no cursor of a page sorted by {sort.column}."
            ) from error


def _encode_cursor(row: Column, sort: Sort, key: Sequence[str]) -> Column:
    names = dict.fromkeys([sort.column, *key])
    return to_json(struct(*(row[name].alias(name) for name in names)))


def _literal(value: Any, kind: DataType) -> Column:
    if isinstance(value, dict):
        return from_json(lit(json.dumps(value)), kind)
    return lit(value).cast(kind)


def sort_order(sort: Sort, key: Sequence[str]) -> list[Column]:
    direction = desc_nulls_last if sort.descending else asc_nulls_first
    tiebreakers = [asc(quoted(name)) for name in key if name != sort.column]
    return [direction(quoted(sort.column)), *tiebreakers]


def page_number(position: ColumnLike, size: int = DEFAULT_PAGE_SIZE) -> Column:
    """Return the 1-based page number for a 1-based row position."""
    return floor_div(as_column(position) - 1, size) + 1


def _sorts_after(row: Cursor, other: Cursor, descending: bool) -> Column:
    """Check whether ``row`` sorts after ``other``, in a form that allows Parquet filter pushdown."""
    has_higher_key = lit(False)
    for row_key, other_key in reversed(list(zip(row.key, other.key, strict=True))):
        has_higher_key = (row_key > other_key) | (
            (row_key == other_key) & has_higher_key
        )
    low, high = (row.value, other.value) if descending else (other.value, row.value)
    is_tied = row.value.eqNullSafe(other.value)
    return (low < high) | (low.isNull() & high.isNotNull()) | (is_tied & has_higher_key)


def page(
    rows: DataFrame,
    sort: Sort,
    key: Sequence[str],
    size: int = DEFAULT_PAGE_SIZE,
    after: Cursor | str | None = None,
) -> DataFrame:
    """Return up to ``size`` rows after the cursor, with ``place``, ``has_next`` and ``next_cursor``."""
    if size < 1:
        raise ValueError("A page holds at least one row.")

    def to_cursor(row: Column | DataFrame | dict[str, Column]) -> Cursor:
        return Cursor(row[sort.column], [row[name] for name in key])

    def compare(left: Column, right: Column) -> Column:
        return when(
            _sorts_after(to_cursor(left), to_cursor(right), sort.descending), 1
        ).otherwise(-1)

    if isinstance(after, str):
        after = Cursor.parse(after, sort, key)
    if after is not None:
        values = {sort.column: after.value, **dict(zip(key, after.key, strict=True))}
        last_row = {
            n: _literal(value, rows.schema[n].dataType) for n, value in values.items()
        }
        rows = rows.where(
            _sorts_after(to_cursor(rows), to_cursor(last_row), sort.descending)
        )
    # Fetch one extra row to detect whether there is a next page.
    head_df = rows.orderBy(*sort_order(sort, key)).limit(size + 1)
    has_next = F.size("head") > size
    page_cursor = when(has_next, _encode_cursor(get("head", size - 1), sort, key))
    return (
        head_df.agg(
            array_sort(collect_list(struct(*rows.columns)), compare).alias("head")
        )
        .withColumns({"has_next": has_next, "next_cursor": page_cursor})
        .select(posexplode(F.slice("head", 1, size)), "has_next", "next_cursor")
        .select((col("pos") + 1).alias("place"), "col.*", "has_next", "next_cursor")
    )


def paginate_all(
    rows: DataFrame, sort: Sort, key: Sequence[str], size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return every page that ``page`` would produce, with ``page_no``, using one distributed sort."""
    numbered_df = with_position(rows, sort_order(sort, key), "_position")
    position = col("_position")
    last_position = numbered_df.agg(F.max("_position")).scalar()
    is_page_boundary = (position % size == 0) & (position < last_position)
    row_cursor = when(
        is_page_boundary, _encode_cursor(struct(*rows.columns), sort, key)
    )
    page_cursor = F.max("next_cursor").over(Window.partitionBy("page_no"))
    paged_df = numbered_df.withColumns(
        {"page_no": page_number(position, size), "next_cursor": row_cursor}
    )
    return paged_df.select(
        "page_no",
        ((position - 1) % size + 1).cast("int").alias("place"),
        *rows.columns,
        page_cursor.isNotNull().alias("has_next"),
        page_cursor.alias("next_cursor"),
    )


def next_cursor(page_rows: DataFrame) -> str | None:
    """Return the cursor for the next page, or None if this is the last page."""
    first_row = page_rows.select("next_cursor").first()
    return first_row and first_row.next_cursor
