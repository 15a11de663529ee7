"""Parse manually entered cells. Values are not trimmed, and unparseable cells become null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    expr,
    lit,
    nullif,
    try_to_date,
    when,
)

from puzzleshelf.functions import ColumnLike, as_column

DATE_PATTERN = r"\A[0-9]{1,2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z"
DATE_FORMAT = "d-MMM-yyyy"
NUMBER_PATTERN = r"\A[0-9]{1,18}\z"


def is_non_empty(cell: ColumnLike) -> Column:
    """Return true unless the cell is null or empty. Whitespace counts as non-empty."""
    return null_to_blank(cell) != ""


def blank_to_null(cell: ColumnLike) -> Column:
    return nullif(cell, lit(""))


def null_to_blank(cell: ColumnLike) -> Column:
    return coalesce(cell, lit(""))


def sheet_date(cell: ColumnLike) -> Column:
    """Parse a date like ``9-Mar-2021`` (case-insensitive month). Invalid dates become null."""
    return when(as_column(cell).rlike(DATE_PATTERN), try_to_date(cell, DATE_FORMAT))


def whole_number(cell: ColumnLike) -> Column:
    """Parse an integer of 1 to 18 digits, which always fits in a bigint."""
    cell = as_column(cell)
    return when(cell.rlike(NUMBER_PATTERN), cell.try_cast("bigint"))


def non_empty_values(columns: Sequence[str]) -> Column:
    """Return an array of the non-empty values in column order, skipping any gaps."""
    return array_remove(array(*map(null_to_blank, columns)), "")


def has_duplicate_values(columns: Sequence[str]) -> Column:
    """Return true if a non-empty value appears in more than one of the columns.

    Most cells are empty and short-circuit after a single comparison.
    """
    conditions = (
        f"({column} <> '' AND {column} IN ({', '.join(columns[:index])}))"
        for index, column in enumerate(columns[1:], 1)
    )
    return expr(f"({' OR '.join(conditions)}) IS TRUE")
